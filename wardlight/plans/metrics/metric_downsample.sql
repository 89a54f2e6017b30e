-- Readings per metric and period, at four grains.
SELECT grain_min, metric, time_bucket(to_minutes(grain_min), ts) AS period_start,
    count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
    sum(value) AS sum_value, avg(value) AS avg_value
FROM finite_readings, unnest([1, 15, 30, 1440]) AS grains(grain_min)
GROUP BY ALL
