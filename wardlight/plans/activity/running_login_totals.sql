-- Each user's logins and refusals so far.
SELECT line_id, site, user_name, ts, count(*) OVER so_far AS attempts,
    count(*) FILTER (NOT allowed) OVER so_far AS refused
FROM security_log_ingest
WINDOW so_far AS (PARTITION BY site, user_name ORDER BY ts, line_id)
