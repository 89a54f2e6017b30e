-- Every accessed path with ".", ".." and repeated slashes resolved.
WITH resolved AS (
    SELECT src, count(*) AS event_count, list_reduce(
        list_prepend('', list_filter(string_split(src, '/'), lambda part: part NOT IN ('', '.'))),
        lambda path, part: if(part = '..', regexp_replace(path, '/[^/]*$', ''), path || '/' || part)
    ) AS path
    FROM hdfs_audit_ingest
    WHERE src <> ''
    GROUP BY src
)
SELECT src,
    CASE WHEN path = '' THEN '/' WHEN src[1] IN ('/', '.') THEN path ELSE '.' || path END
        AS normalized,
    event_count
FROM resolved
