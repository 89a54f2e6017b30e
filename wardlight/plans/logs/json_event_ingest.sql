-- The JSON objects of the query log, with defaults for unusable members.
WITH objects AS (
    SELECT DISTINCT line_id, site, line
    FROM service_log
    WHERE log_type = 'cql' AND json_type(try_cast(line AS JSON)) = 'OBJECT'
), texts AS (
    SELECT line_id, site, list_transform(
        ['timestamp', 'user', 'host', 'source', 'category', 'type', 'ks', 'cf', 'operation',
            'masked_columns', 'other_columns'],
        lambda member: CASE
            WHEN json_type(line, member) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(line, member)
            WHEN json_type(line, member) = 'ARRAY' AND list_has_all(['VARCHAR'], list_transform(
                    json_extract(json_extract(line, member), '$[*]'), lambda item: json_type(item)))
                THEN coalesce(array_to_string(
                    json_extract_string(json_extract(line, member), '$[*]'), ','), '')
            ELSE 'NA' END) AS text
    FROM objects
)
SELECT line_id, site,
    coalesce(try_cast(regexp_extract(text[1], '^[+-]?\d+$') AS BIGINT), -1) AS ts_ms,
    text[2] AS user_name, text[3] AS host, text[4] AS source, text[5] AS category,
    text[6] AS query_type, text[7] AS ks, text[8] AS cf, text[9] AS operation,
    text[10] AS masked_columns, text[11] AS other_columns
FROM texts
