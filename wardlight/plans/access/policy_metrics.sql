-- Events evaluated, hits and alerts per login policy and minute.
WITH minutes AS (
    SELECT site, date_trunc('minute', ts) AS minute_start, count(*) AS evaluated
    FROM security_log_ingest
    GROUP BY ALL
)
SELECT policy_id, minute_start, site, evaluated,
    (SELECT count(*) FROM policy_hits h
        WHERE h.policy_id = r.policy_id AND date_trunc('minute', h.ts) = minute_start) AS hits,
    (SELECT count(*) FROM policy_alerts a
        WHERE a.policy_id = r.policy_id AND date_trunc('minute', a.ts) = minute_start) AS alerts
FROM checked_revisions r JOIN minutes USING (site)
WHERE application = 'security' AND policy_status = 'active' AND replaced_at IS NULL
