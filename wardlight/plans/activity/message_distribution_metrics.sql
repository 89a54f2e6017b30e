-- Audit events per user and minute.
SELECT site, user_name, date_trunc('minute', ts) AS minute_start, count(*) AS messages
FROM hdfs_audit_ingest
GROUP BY ALL
