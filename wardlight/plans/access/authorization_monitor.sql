-- Throttled alerts on logins.
SELECT policy_id, line_id, site, ts, user_name, allowed, n
FROM policy_alerts
WHERE application = 'security'
