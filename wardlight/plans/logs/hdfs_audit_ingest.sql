-- Audit lines that start with a real time and hold all markers in order.
WITH located AS (
    SELECT DISTINCT *,
        try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' AS ts,
        instr(line, 'allowed=') AS a, instr(line, 'ugi=') AS u, instr(line, 'ip=/') AS i,
        instr(line, 'cmd=') AS c, instr(line, 'src=') AS s, instr(line, 'dst=') AS d,
        instr(line, 'perm=') AS p, E' \t\n\x0b\f\r' AS blank
    FROM hdfs_audit_log
    WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} ')
), ordered AS (
    SELECT *, line[u + 4:i - 1] AS ugi
    FROM located
    WHERE ts IS NOT NULL AND 0 < a AND a < u AND u < i AND i < c AND c < s AND s < d AND d < p
)
SELECT line_id, site, received_at, ts,
    trim(split_part(ugi, CASE WHEN '/' IN ugi THEN '/' WHEN '@' IN ugi THEN '@' ELSE '(' END, 1),
        blank) AS user_name,
    trim(line[i + 4:c - 1], blank) AS host,
    trim(line[c + 4:s - 1], blank) AS cmd,
    nullif(trim(line[s + 4:d - 1], blank), 'null') AS src,
    nullif(trim(line[d + 4:p - 1], blank), 'null') AS dst,
    lower(trim(line[a + 8:u - 1], blank)) = 'true' AS allowed
FROM ordered
