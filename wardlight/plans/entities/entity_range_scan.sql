-- The runs in a range of time.
SELECT run_id, ts, site, queue, status, duration_ms
FROM job_runs
WHERE ts >= TIMESTAMPTZ '2024-03-05 06:00:00+00' AND ts < TIMESTAMPTZ '2024-03-08 18:00:00+00'
