-- Events and refusals below every folder.
WITH levels AS (
    SELECT site, allowed, string_split(normalized, '/') AS parts,
        unnest(range(len(parts) - 1))::INT AS depth
    FROM hdfs_audit_ingest JOIN path_normalization USING (src)
    WHERE starts_with(src, '/') AND normalized <> '/'
)
SELECT site, if(depth = 0, '/', array_to_string(parts[:depth + 1], '/')) AS folder, depth,
    count(*) AS event_count, count(*) FILTER (NOT allowed) AS refused
FROM levels
GROUP BY ALL
