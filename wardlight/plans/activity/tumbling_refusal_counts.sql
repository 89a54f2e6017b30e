-- Ten-minute periods in which an address was refused three times or more.
SELECT site, host, time_bucket(INTERVAL 10 MINUTE, ts) AS period_start, count(*) AS event_count,
    count(*) FILTER (NOT allowed) AS refused, min(ts) AS first_ts, max(ts) AS last_ts
FROM hdfs_audit_ingest
GROUP BY ALL
HAVING refused >= 3
