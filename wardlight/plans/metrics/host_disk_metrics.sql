-- The numbers in disk throughput, space and health probes.
WITH throughput AS (
    SELECT * FROM probe_lines
    WHERE kind = 'iostat' AND starts_with(line, 'sd')
    QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY place)
        > count(*) OVER (PARTITION BY probe_id) // 2
), space AS (
    SELECT *, rtrim(words[1][6:], '0123456789') AS disk FROM probe_lines
    WHERE kind = 'df' AND starts_with(line, '/dev/')
    QUALIFY place = min(place) OVER (PARTITION BY probe_id, disk)
), samples AS (
    SELECT probe_id, 'disk.' || name AS metric, words[1] AS device, words[word] AS text
    FROM throughput, (VALUES (6, 'readrate'), (7, 'writerate'), (10, 'avgwaittime'),
        (12, 'utilization')) AS wanted(word, name)
    UNION ALL
    SELECT probe_id, 'disk.' || name, disk, rtrim(words[word], '%')
    FROM space, (VALUES (2, 'disktotal'), (3, 'diskused'), (5, 'usage')) AS wanted(word, name)
    UNION ALL
    SELECT probe_id, 'smartdisk.' || words[2], 'smartdisk', words[-1]
    FROM probe_lines
    WHERE kind = 'smart' AND len(words) > 1 AND regexp_full_match(words[1], '\d+')
)
SELECT probe_id, site, host, polled_at AS ts, lower('system.' || metric) AS metric, device,
    try_cast(text AS DOUBLE) AS value
FROM samples JOIN host_probes USING (probe_id)
WHERE isfinite(value)
