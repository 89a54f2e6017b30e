-- Every refused login that a successful one and then a deletion follow within ten minutes.
WITH logged_in AS (
    SELECT r.line_id AS refused_id, s.line_id AS login_id, site, user_name, r.ts AS start_ts,
        s.ts AS login_ts
    FROM security_log_ingest r JOIN security_log_ingest s USING (site, user_name)
    WHERE NOT r.allowed AND s.allowed AND (s.ts, s.line_id) > (r.ts, r.line_id)
    QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.ts, s.line_id) = 1
)
SELECT refused_id, login_id, d.line_id AS delete_id, site, user_name, start_ts,
    d.ts AS end_ts, d.src
FROM logged_in JOIN hdfs_audit_ingest d USING (site, user_name)
WHERE d.cmd = 'delete' AND d.allowed AND d.ts > login_ts AND d.ts <= start_ts + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY refused_id ORDER BY d.ts, d.line_id) = 1
