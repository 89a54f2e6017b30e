-- Seconds paused per two minutes, and the heap in use at each pause time.
WITH gauges AS (
    SELECT line_id, site, source_host, ts, unnest([
        {metric: 'gc.memory.young.used', known: young_gced, used: young_used_k},
        {metric: 'gc.memory.tenured.used', known: tenured_gced, used: tenured_used_k},
        {metric: 'gc.memory.total.used', known: heap_known, used: heap_used_k}], recursive := true)
    FROM gc_pause_ingest
    WHERE ts IS NOT NULL
)
SELECT site, source_host, metric, ts, arg_max(used, line_id)::DOUBLE AS value
FROM gauges
WHERE known
GROUP BY ALL
UNION ALL
SELECT site, source_host, 'gc.pausetime', time_bucket(INTERVAL 2 MINUTE, ts), sum(pause_sec)
FROM gc_pause_ingest
WHERE ts IS NOT NULL
GROUP BY ALL
