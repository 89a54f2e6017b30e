-- The failed runs in one row.
SELECT count(*) AS runs, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(bytes_read)::BIGINT AS sum_bytes, avg(duration_ms) AS avg_duration_ms,
    max(duration_ms) AS max_duration_ms
FROM job_runs
WHERE status = 'FAILED'
