-- Order statistics of each user's training log densities.
WITH gathered AS (
    SELECT site, user_name, count(*) AS periods, list(log_density ORDER BY log_density) AS ascending
    FROM log_densities
    WHERE is_training
    GROUP BY ALL
)
SELECT site, user_name, periods, ascending[1] AS min_log_density,
    ascending[round(0.05 * periods)::BIGINT + 1] AS p05_log_density,
    ascending[least(round(0.5 * periods)::BIGINT, periods - 1) + 1] AS median_log_density,
    ascending[periods] AS max_log_density
FROM gathered
