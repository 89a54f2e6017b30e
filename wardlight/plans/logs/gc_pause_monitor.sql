-- Full collections, and pauses that bring a host to 30 seconds within ten minutes.
SELECT 'full_gc' AS rule_name, line_id, site, source_host, ts, pause_sec AS paused_sec
FROM gc_pause_ingest
WHERE ts IS NOT NULL AND perm_gced
UNION ALL
SELECT 'long_pauses', p.line_id, p.site, p.source_host, p.ts,
    sum(w.pause_sec::DECIMAL(18, 9))::DOUBLE
FROM gc_pause_ingest p JOIN gc_pause_ingest w USING (site, source_host)
WHERE w.ts > p.ts - INTERVAL 10 MINUTE AND (w.ts, w.line_id) <= (p.ts, p.line_id)
GROUP BY ALL
HAVING sum(w.pause_sec::DECIMAL(18, 9)) >= 30
