-- The stored runs that the change feed deletes.
SELECT * FROM job_runs WHERE run_id IN (SELECT run_id FROM job_run_changes WHERE op = 'DELETE')
