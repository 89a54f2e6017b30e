-- Busy shares per core since boot, and per host since its previous probe.
WITH cores AS (
    SELECT probe_id, words[1] AS device, site, host, ts,
        list_sum(try_cast(words[2:10] AS BIGINT[])) AS total,
        total - try_cast(words[5] AS BIGINT) AS busy
    FROM probe_lines
    WHERE kind = 'stat' AND regexp_matches(line, '^\s*cpu\d+(\s+\d+){9}(\s|$)')
    QUALIFY place = min(place) OVER (PARTITION BY probe_id, words[1])
), changes AS (
    SELECT probe_id, 'cpu' AS device, site, host, ts,
        sum(total) - lag(sum(total), 1, 0) OVER history AS total,
        sum(busy) - lag(sum(busy), 1, 0) OVER history AS busy
    FROM cores
    GROUP BY probe_id, site, host, ts
    WINDOW history AS (PARTITION BY site, host ORDER BY ts, probe_id)
)
SELECT probe_id, device, site, host, ts,
    round((100 * busy / nullif(total, 0))::DECIMAL(30, 12), 2)::DOUBLE AS usage_pct
FROM (FROM cores UNION ALL FROM changes)
