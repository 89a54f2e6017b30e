-- Gap-free buckets of 45 minutes per site and queue.
WITH placed AS (
    SELECT *,
        (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-03-04 00:20:00+00')) // 2700000000 AS bucket
    FROM tagged_runs
    WHERE ts >= TIMESTAMPTZ '2024-03-04 00:20:00+00' AND ts < TIMESTAMPTZ '2024-03-10 23:00:00+00'
), grid AS (
    SELECT *, unnest(range(223)) AS bucket FROM (SELECT DISTINCT site, queue FROM placed)
)
SELECT site, queue, bucket::INT AS bucket,
    TIMESTAMPTZ '2024-03-04 00:20:00+00' + to_minutes(45 * bucket) AS bucket_start,
    count(run_id) AS runs, coalesce(sum(num_maps), 0)::BIGINT AS sum_maps,
    coalesce(avg(duration_ms), 0) AS avg_duration_ms
FROM grid LEFT JOIN placed USING (site, queue, bucket)
GROUP BY site, queue, bucket
