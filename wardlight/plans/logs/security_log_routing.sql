-- The topic and routing key of every authorisation line.
WITH split AS (
    SELECT DISTINCT line_id, line, regexp_extract_all(line, '\S+') AS words
    FROM service_log
    WHERE log_type = 'security' AND line IS NOT NULL
)
SELECT line_id,
    CASE words[6] WHEN 'failed' THEN 'failed_auth' ELSE 'security' END AS topic,
    CASE words[6]
        WHEN 'failed' THEN string_split(words[8], ':')[1]
        WHEN 'successful' THEN string_split(words[8], '@')[1]
    END AS msg_key,
    line
FROM split
