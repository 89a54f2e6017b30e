-- The mean, deviation, share and rank of each command in a user's training minutes.
SELECT site, user_name, cmd, count(*) AS periods, sum(calls) / count(*) AS mean_count,
    coalesce(stddev_samp(calls), 0) AS stddev_count, stddev_count <= 0.001 AS low_variance,
    sum(calls) / nullif(sum(sum(calls)) OVER (PARTITION BY site, user_name), 0) AS share,
    (row_number() OVER (PARTITION BY site, user_name ORDER BY sum(calls) DESC, feature))::INT
        AS place
FROM command_counts
WHERE period_start < TIMESTAMPTZ '2024-03-09 00:00:00+00'
GROUP BY site, user_name, cmd, feature
