-- Events and user commands with the sensitivity of their path and the zone of their address.
WITH merged AS (
    SELECT line_id, 'log' AS origin, * EXCLUDE (line_id, received_at) FROM hdfs_audit_ingest
    UNION ALL
    SELECT line_id, 'user', * EXCLUDE (line_id) FROM hdfs_user_commands
)
SELECT e.*,
    coalesce((
        SELECT r.sensitivity_type FROM sensitivity_rules r
        WHERE r.kind = 'hdfs' AND r.site = e.site AND lower(r.resource) = lower(p.normalized)
        ORDER BY r.rule_id LIMIT 1), 'NA') AS sensitivity_type,
    coalesce((
        SELECT z.security_zone FROM ip_zones z WHERE z.iphost = e.host
        ORDER BY z.entry_id DESC LIMIT 1), 'NA') AS security_zone
FROM merged e LEFT JOIN path_normalization p ON p.src = e.src
