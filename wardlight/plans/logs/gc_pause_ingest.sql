-- Pauses with their heap sizes; a concurrent mode failure takes the previous pause's time.
WITH marked AS (
    SELECT DISTINCT line_id, site, source_host, line,
        try_strptime(line[:28], '%Y-%m-%dT%H:%M:%S.%g%z') AS own_ts,
        CASE WHEN '[ParNew: ' IN line THEN 'young' WHEN 'CMS-initial-mark' IN line THEN 'mark'
            WHEN 'CMS-remark' IN line THEN 'remark' WHEN '[CMS Perm' IN line THEN 'full'
            WHEN '(promotion failed)' IN line THEN 'promotion' END AS marker,
        regexp_replace(line, '->\d+K', '', 'g') AS sizes
    FROM service_log
    WHERE log_type = 'gc' AND regexp_matches(line, '\[Times: [^\]]* secs\]\s*$')
), sized AS (
    SELECT *,
        regexp_extract(sizes, 'ParNew[ a-z()]*: (\d+)K\((\d+)K\)', ['used', 'total']) AS young,
        regexp_extract(sizes, '(?:\[CMS|mark|mode failure\)): (\d+)K\((\d+)K\)', ['used', 'total'])
            AS tenured,
        regexp_extract(sizes, 'CMS Perm ?: (\d+)K\((\d+)K\)', ['used', 'total']) AS perm,
        regexp_extract(sizes, '\[ParNew: .*?K\).*? (\d+)K\((\d+)K\)', ['used', 'total']) AS heap
    FROM marked
    WHERE marker IS NOT NULL
        AND (own_ts IS NOT NULL OR starts_with(ltrim(line), '(concurrent mode failure)'))
)
SELECT line_id, site, source_host,
    last_value(own_ts IGNORE NULLS) OVER (PARTITION BY site, source_host ORDER BY line_id) AS ts,
    CASE WHEN marker IN ('young', 'promotion') THEN 'YoungGC' WHEN marker = 'full' THEN 'FullGC'
        ELSE 'TenuredGC' END AS event_type,
    try_cast(if(marker = 'promotion',
        regexp_extract(line, 'real=([\d.]+) secs\]\s*$', 1),
        regexp_extract(line, '([\d.]+) secs\] *\[Times[^\]]*\]\s*$', 1)) AS DOUBLE) AS pause_sec,
    young.used <> '' AS young_gced,
    ('0' || young.used)::BIGINT AS young_used_k, ('0' || young.total)::BIGINT AS young_total_k,
    tenured.used <> '' AND marker <> 'mark' AS tenured_gced,
    ('0' || tenured.used)::BIGINT AS tenured_used_k,
    ('0' || tenured.total)::BIGINT AS tenured_total_k,
    perm.used <> '' AS perm_gced,
    ('0' || perm.used)::BIGINT AS perm_used_k, ('0' || perm.total)::BIGINT AS perm_total_k,
    heap.used <> '' AS heap_known,
    ('0' || heap.used)::BIGINT AS heap_used_k, ('0' || heap.total)::BIGINT AS heap_total_k
FROM sized
