-- Six-hourly mean durations of the five groups with the highest mean over the week.
WITH placed AS (
    SELECT *,
        (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-03-04 00:00:00+00')) // 21600000000 AS bucket
    FROM tagged_runs
    WHERE duration_ms IS NOT NULL
        AND ts >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-11 00:00:00+00'
), leaders AS (
    SELECT cluster, queue,
        (row_number() OVER (ORDER BY avg(duration_ms) DESC, cluster, queue))::INT AS place,
        avg(duration_ms) AS avg_duration_ms
    FROM placed
    GROUP BY cluster, queue
    QUALIFY place <= 5
), points AS (
    SELECT cluster, queue, place, avg_duration_ms, bucket, coalesce(avg(duration_ms), 0) AS point
    FROM (SELECT *, unnest(range(28)) AS bucket FROM leaders)
        LEFT JOIN placed USING (cluster, queue, bucket)
    GROUP BY ALL
)
SELECT cluster, queue, place, avg_duration_ms, list(point ORDER BY bucket) AS series
FROM points
GROUP BY ALL
