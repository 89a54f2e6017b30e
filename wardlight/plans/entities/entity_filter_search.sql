-- The runs that each saved search finds.
WITH searched AS (
    SELECT run_id, queue, job_name, status,
        status IN ('FAILED', 'KILLED') AND num_maps >= 100 AS large_failures,
        queue NOT IN ('etl', 'adhoc') AND duration_ms < 30000 AS short_elsewhere,
        regexp_full_match(queue, 'etl|ops') AND NOT regexp_full_match(job_name, 'load_.*')
            AS routine_not_load,
        job_name ILIKE '%export%' AND job_name NOT ILIKE '%accounts%' AS exports,
        cluster IS NULL OR (status <> 'SUCCEEDED' AND cpu_sec IS NOT NULL AND slack_sec <= 0)
            AS incomplete
    FROM job_runs
)
SELECT search_name, run_id, queue, job_name, status
FROM searched UNPIVOT (passes FOR search_name IN
    (large_failures, short_elsewhere, routine_not_load, exports, incomplete))
WHERE passes
