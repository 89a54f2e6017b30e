-- The numbers in memory, load, uptime, network and temperature probes.
WITH memory AS (
    SELECT *, rtrim(words[1], ':') AS name, try_cast(words[2] AS DOUBLE) AS amount
    FROM probe_lines
    WHERE kind = 'meminfo' AND regexp_full_match(line, '\S+:\s+\d+(\s+\S+)?\s*')
), samples AS (
    SELECT probe_id, concat_ws('.', 'memory', translate(name, '()', ''), words[3]) AS metric,
        'memory' AS device, amount AS value
    FROM memory
    UNION ALL
    SELECT probe_id, 'memory.usage', 'memory',
        round(100 * sum(if(name = 'MemTotal', amount, -amount))
            / nullif(sum(amount) FILTER (name = 'MemTotal'), 0), 2)
    FROM memory
    WHERE name IN ('MemTotal', 'MemFree', 'Buffers', 'Cached')
    GROUP BY probe_id
    HAVING count(*) = 4
    UNION ALL
    SELECT probe_id, 'cpu.loadavg.' || span, 'cpu', try_cast(words[word] AS DOUBLE)
    FROM probe_lines, (VALUES (1, '1min'), (2, '5min'), (3, '15min')) AS spans(word, span)
    WHERE kind = 'loadavg'
    UNION ALL
    SELECT probe_id, 'uptime.' || name || '.day', NULL,
        round((try_cast(words[word] AS DOUBLE) / 86400)::DECIMAL(30, 11), 2)::DOUBLE
    FROM probe_lines, (VALUES (1, 'uptime'), (2, 'idletime')) AS clocks(word, name)
    WHERE kind = 'uptime'
    UNION ALL
    SELECT probe_id, 'nic.' || direction || counter, trim(split_part(line, ':', 1)),
        try_cast(regexp_extract_all(split_part(line, ':', 2), '\S+')[skipped + word] AS DOUBLE)
    FROM probe_lines, (VALUES (0, 'received'), (8, 'transmit')) AS directions(skipped, direction),
        (VALUES (1, 'bytes'), (2, 'packets'), (3, 'errs'), (4, 'drop')) AS counters(word, counter)
    WHERE kind = 'netdev' AND regexp_matches(line, '^\s*eth\d+:')
    UNION ALL
    SELECT probe_id, 'cpu.temp', words[1], try_cast(regexp_extract(line, '\|\s*(\S+)', 1) AS DOUBLE)
    FROM probe_lines
    WHERE kind = 'temp' AND regexp_matches(line, '^\s*CPU\d+\s+Temp\.')
)
SELECT probe_id, site, host, polled_at AS ts, lower('system.' || metric) AS metric, device, value
FROM samples JOIN host_probes USING (probe_id)
WHERE isfinite(value)
