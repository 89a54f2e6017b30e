-- The runs that survive the purge.
SELECT *
FROM job_runs
WHERE ts >= TIMESTAMPTZ '2024-03-06 00:00:00+00' AND (
    ts < TIMESTAMPTZ '2024-03-08 00:00:00+00' AND status = 'KILLED' AND duration_ms < 60000
) IS NOT TRUE
