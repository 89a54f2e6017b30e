-- Authorisation lines with a real time and a message of four words or more.
WITH split AS (
    SELECT DISTINCT line_id, site, received_at,
        try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' AS ts,
        regexp_extract_all(regexp_split_to_array(line, ':\s')[-1], '\S+') AS words,
        words[4] AS who
    FROM service_log
    WHERE log_type = 'security'
        AND regexp_matches(line, '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} .*:\s')
)
SELECT line_id, site, received_at, ts,
    split_part(who, CASE WHEN '/' IN who THEN '/' WHEN '@' IN who THEN '@' ELSE '(' END, 1)
        AS user_name,
    lower(words[2]) = 'successful' AS allowed
FROM split
WHERE ts IS NOT NULL AND len(words) >= 4
