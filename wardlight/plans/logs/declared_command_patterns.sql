-- Uploads, publications and moves to the trash, each step being the first fitting later event.
WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ts, line_id) AS place FROM hdfs_audit_ingest
), renamed AS (
    SELECT a.* REPLACE (b.dst AS dst, b.place AS place), b.line_id AS last_id
    FROM events a JOIN events b USING (site, user_name, host, src)
    WHERE a.cmd = 'create' AND b.cmd = 'rename' AND b.place > a.place
        AND b.ts <= a.ts + INTERVAL 1 HOUR
    QUALIFY b.place = min(b.place) OVER (PARTITION BY a.line_id)
)
SELECT 'user:upload' AS cmd, line_id, last_id, site, ts, user_name, host, src, dst, allowed
FROM renamed WHERE ends_with(src, '._COPYING_')
UNION ALL
SELECT 'user:publish', r.line_id, arg_min(c.line_id, c.place), site, r.ts, user_name, host, r.src,
    r.dst, r.allowed
FROM renamed r JOIN events c USING (site, user_name, host)
WHERE c.cmd = 'setPermission' AND c.src = r.dst AND c.place > r.place
    AND c.ts <= r.ts + INTERVAL 1 HOUR
GROUP BY ALL
UNION ALL
SELECT 'user:trash', line_id, line_id, site, ts, user_name, host, src, NULL, allowed
FROM events WHERE contains(cmd, 'TO_TRASH')
