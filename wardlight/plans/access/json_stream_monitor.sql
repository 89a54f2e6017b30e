-- Throttled alerts on the database query log.
SELECT policy_id, line_id, site, ts_ms, user_name, source, category, ks, cf, masked_columns, n
FROM policy_alerts
WHERE application = 'cql'
