-- Values that fit a fragment; a start that fits nothing offers all values.
SELECT 'job_name' AS field_name, job_name AS suggestion FROM job_runs
WHERE job_name ILIKE '%payroll%'
UNION
SELECT 'queue', queue FROM job_runs WHERE queue IS NOT NULL
QUALIFY queue ILIKE 'et%' OR NOT bool_or(queue ILIKE 'et%') OVER ()
UNION
SELECT 'status', status FROM job_runs WHERE status IS NOT NULL
QUALIFY status ILIKE 'zz%' OR NOT bool_or(status ILIKE 'zz%') OVER ()
