-- HBase access lines, with the scope qualified by namespace and family.
WITH laid_out AS (
    SELECT DISTINCT line_id, site,
        try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' AS ts,
        regexp_extract(line,
            '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} .*?Access (allowed|denied) for user .*?'
            || '; remote address: /?(.*?); request: (.*?); context: \((.*)\)',
            ['status', 'host', 'request', 'pairs']) AS part
    FROM service_log
    WHERE log_type = 'hbase'
), pairs AS (
    SELECT line_id, place, trim(split_part(pair, '=', 1)) AS name,
        trim(pair[instr(pair, '=') + 1:]) AS text
    FROM laid_out, unnest(string_split(part.pairs, ',')) WITH ORDINALITY AS listed(pair, place)
    WHERE '=' IN pair
), context AS (
    SELECT line_id,
        arg_max(text, place) FILTER (name = 'user') AS who,
        arg_max(text, place) FILTER (name = 'action') AS action,
        arg_max(text, place) FILTER (name = 'scope') AS logged,
        arg_max(text, place) FILTER (name = 'family') AS family
    FROM pairs
    GROUP BY line_id
)
SELECT line_id, site, ts,
    trim(string_split(who,
        CASE WHEN '/' IN who THEN '/' WHEN '@' IN who THEN '@' ELSE '(' END)[1]) AS user_name,
    part.host AS host, part.request AS request, action,
    CASE WHEN family <> '' THEN if(':' IN logged, '', 'default:') || logged || ':' || family
        ELSE logged END AS scope,
    part.status AS status
FROM laid_out LEFT JOIN context USING (line_id)
WHERE ts IS NOT NULL AND part.status <> ''
