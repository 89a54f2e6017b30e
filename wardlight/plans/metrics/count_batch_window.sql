-- Full batches of ten readings.
WITH batched AS (
    SELECT *,
        (row_number() OVER (PARTITION BY site, host, metric ORDER BY place) - 1) // 10 AS batch_no
    FROM finite_readings
)
SELECT site, host, metric, batch_no, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(event_id, place) AS last_id, avg(value) AS avg_value, max(value) AS max_value
FROM batched
GROUP BY ALL
HAVING count(*) = 10
