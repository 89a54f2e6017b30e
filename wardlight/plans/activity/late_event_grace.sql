-- Per user and minute, the events that arrived before and after the minute was closed.
WITH arrivals AS (
    SELECT site, user_name, date_trunc('minute', ts) AS minute_start,
        minute_start + INTERVAL 65 SECOND AS deadline,
        max(ts) OVER (PARTITION BY site, user_name ORDER BY received_at, line_id) AS seen,
        max(ts) OVER (PARTITION BY site, user_name) AS seen_in_the_end
    FROM hdfs_audit_ingest
)
SELECT site, user_name, minute_start, count(*) FILTER (seen <= deadline) AS counted,
    count(*) FILTER (seen > deadline) AS dropped, bool_or(seen_in_the_end > deadline) AS is_closed
FROM arrivals
GROUP BY ALL
