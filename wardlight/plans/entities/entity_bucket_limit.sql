-- The three newest runs of every site, user and queue.
WITH filled AS (
    SELECT run_id, coalesce(nullif(COLUMNS(['site', 'user_name', 'queue']), ''), 'unassigned'), ts
    FROM job_runs
)
SELECT run_id, site, user_name, queue, ts,
    (row_number() OVER (PARTITION BY site, user_name, queue ORDER BY ts DESC, run_id))::INT AS place
FROM filled
QUALIFY place <= 3
