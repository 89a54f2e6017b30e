-- Events that bring an address which is new for their user.
WITH seen AS (
    SELECT *, lag(host) OVER (PARTITION BY site, user_name ORDER BY ts, line_id) AS previous_host,
        row_number() OVER (PARTITION BY site, user_name, host ORDER BY ts, line_id) = 1 AS is_new
    FROM hdfs_audit_ingest
)
SELECT line_id, site, user_name, ts, host, previous_host,
    row_number() OVER (PARTITION BY site, user_name ORDER BY ts, line_id) - 1 AS known_hosts
FROM seen
WHERE is_new
QUALIFY known_hosts > 0
