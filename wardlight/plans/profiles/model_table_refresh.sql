-- Each user's newest density model out of three runs on two days each.
WITH runs AS (
    SELECT *, epoch_ms(cutoff) AS version, avg(calls) OVER habit AS mean_count,
        coalesce(stddev_samp(calls) OVER habit, 0) AS deviation
    FROM command_counts,
        unnest(['2024-03-06 00:00:00+00', '2024-03-08 00:00:00+00',
            '2024-03-10 00:00:00+00']::TIMESTAMPTZ[]) AS schedule(cutoff)
    WHERE period_start >= cutoff - INTERVAL 48 HOUR AND period_start < cutoff
    WINDOW habit AS (PARTITION BY site, user_name, cutoff, cmd)
), densities AS (
    SELECT site, user_name, version, period_start, sum(CASE WHEN deviation <= 0.001 THEN 0 ELSE
        -pow((calls - mean_count) / deviation, 2) / 2 / ln(10) - log10(deviation * sqrt(2 * pi()))
        END) AS log_density
    FROM runs
    GROUP BY ALL
)
SELECT site, user_name, 'DE' AS algorithm, version, count(*) OVER stored AS version_count,
    count(*) AS periods, min(log_density) AS min_log_density
FROM densities
GROUP BY site, user_name, version
WINDOW stored AS (PARTITION BY site, user_name)
QUALIFY version = max(version) OVER stored
