-- Every look that an append and another look on the same file follow within ten minutes.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ts, line_id) AS place FROM hdfs_audit_ingest
), looks AS (
    SELECT * FROM numbered WHERE cmd = 'getfileinfo'
), appends AS (
    SELECT * FROM numbered WHERE cmd = 'append'
)
SELECT a.line_id AS first_id, b.line_id AS second_id, c.line_id AS third_id, a.site, a.user_name,
    a.src, a.ts AS start_ts, c.ts AS end_ts
FROM looks a
    ASOF JOIN appends b
        ON b.site = a.site AND b.user_name = a.user_name AND b.src = a.src AND a.place < b.place
    ASOF JOIN looks c
        ON c.site = a.site AND c.user_name = a.user_name AND c.src = a.src AND b.place < c.place
WHERE c.ts <= a.ts + INTERVAL 10 MINUTE
