-- Throttled alerts on HBase accesses.
SELECT policy_id, line_id, site, ts, user_name, host, request, action, scope, status,
    sensitivity_type, n
FROM policy_alerts
WHERE application = 'hbase'
