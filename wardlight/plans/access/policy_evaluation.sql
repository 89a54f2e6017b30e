-- Unthrottled hits of the file-system policies.
SELECT policy_id, line_id, origin, site, ts, user_name, n
FROM policy_hits
WHERE application = 'hdfs'
