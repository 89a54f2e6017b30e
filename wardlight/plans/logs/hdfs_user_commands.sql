-- Reads, appends, and uploads found by walking each target's events with one open attempt.
WITH RECURSIVE steps AS (
    SELECT *, if(cmd = 'delete', src, src[:-11]) AS target,
        dense_rank() OVER (ORDER BY site, user_name, host, target) AS upload,
        row_number() OVER (PARTITION BY site, user_name, host, target ORDER BY ts, line_id) AS place
    FROM hdfs_audit_ingest
    WHERE (cmd = 'delete' AND src IS NOT NULL) OR ends_with(src, '._COPYING_')
), walk(upload, place, done, first_id, first_ts) AS (
    SELECT DISTINCT upload, 0::BIGINT, 0, NULL::BIGINT, NULL::TIMESTAMPTZ FROM steps
    UNION ALL
    SELECT upload, place, so_far + fits::INT,
        if(so_far = 0, line_id, first_id), if(so_far = 0, ts, first_ts)
    FROM (
        SELECT s.*, w.first_id, w.first_ts,
            if(w.done = 5 OR s.ts > w.first_ts + INTERVAL 1 HOUR, 0, w.done) AS so_far,
            cmd = ['getfileinfo', 'create', 'getfileinfo', 'delete', 'rename'][so_far + 1]
                AND (cmd <> 'rename' OR dst IS NOT DISTINCT FROM target) AS fits
        FROM walk w JOIN steps s ON s.upload = w.upload AND s.place = w.place + 1
    )
)
SELECT line_id, site, ts, user_name, host,
    if(cmd = 'open', 'user:read', 'user:appendToFile') AS cmd, src, dst, allowed
FROM hdfs_audit_ingest
WHERE cmd IN ('open', 'append')
UNION ALL
SELECT line_id, site, ts, user_name, host, 'user:copyFromLocal', NULL, target, allowed
FROM steps
WHERE line_id IN (SELECT first_id FROM walk WHERE done = 5)
