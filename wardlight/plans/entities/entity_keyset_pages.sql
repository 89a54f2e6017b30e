-- The newest 300 runs up to noon on 10 March 2024, in pages of 100.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC, run_id) - 1 AS number
    FROM job_runs
    WHERE ts <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
)
SELECT run_id, (number // 100 + 1)::INT AS page_no, (number % 100 + 1)::INT AS place, ts,
    user_name, status
FROM numbered
WHERE number < 300
