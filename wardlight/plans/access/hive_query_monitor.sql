-- Throttled alerts on Hive accesses.
SELECT policy_id, site, job_id, resource, ts, user_name, command, sensitivity_type, n
FROM policy_alerts
WHERE application = 'hive'
