-- The events of all five applications in one table, with their sensitivity.
SELECT 'hdfs' AS application, * FROM hdfs_audit_enrich
UNION ALL BY NAME
SELECT 'security' AS application, * FROM security_log_ingest
UNION ALL BY NAME
SELECT 'cql' AS application, *, make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS ts
FROM json_event_ingest
UNION ALL BY NAME
SELECT 'hbase' AS application, *, coalesce((
    SELECT r.sensitivity_type FROM sensitivity_rules r
    WHERE r.kind = 'hbase' AND r.site = e.site AND e.scope <> ''
        AND try(regexp_matches(e.scope, r.resource, 'i'))
    ORDER BY r.rule_id LIMIT 1), 'NA') AS sensitivity_type
FROM hbase_audit_ingest e
UNION ALL BY NAME
SELECT 'hive' AS application, *, coalesce((
    SELECT r.sensitivity_type FROM sensitivity_rules r
    WHERE r.kind = 'hive' AND r.site = e.site
        AND try(regexp_full_match(e.resource, r.resource, 'i'))
    ORDER BY r.rule_id LIMIT 1), 'NA') AS sensitivity_type
FROM hive_access_extract e
