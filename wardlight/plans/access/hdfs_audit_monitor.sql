-- Throttled alerts on file-system events and user commands.
SELECT policy_id, line_id, origin, site, ts, user_name, host, cmd, src, dst, allowed,
    sensitivity_type, security_zone, n
FROM policy_alerts
WHERE application = 'hdfs'
