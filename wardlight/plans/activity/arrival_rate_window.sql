-- Messages that are at least their sender's twentieth within a minute of arrival time.
WITH sent AS (SELECT DISTINCT line_id, site, msg_key, received_at FROM hdfs_audit_log)
SELECT m.line_id, site, msg_key, m.received_at, count(*) AS messages
FROM sent m JOIN sent w USING (site, msg_key)
WHERE w.received_at > m.received_at - INTERVAL 1 MINUTE
    AND (w.received_at, w.line_id) <= (m.received_at, m.line_id)
GROUP BY ALL
HAVING count(*) >= 20
