-- Threshold hits, at least ten minutes apart per rule and host.
WITH RECURSIVE hits AS (
    SELECT *, CASE replace(metric, 'hadoop.namenode.', '.')
        WHEN '.dfs.missingblocks' THEN if(value >= 1, 'missing_blocks', NULL)
        WHEN '.fsnamesystemstate.fsstate'
            THEN if(value >= 1 AND component = 'namenode', 'safe_mode', NULL)
        WHEN '.fsnamesystemstate.capacityused' THEN if(value >= 1, 'capacity_used', NULL)
        WHEN '.dfs.lastcheckpointtime'
            THEN if(trunc(value) < epoch_us(ts - INTERVAL 5 HOUR) / 1000, 'stale_checkpoint', NULL)
        WHEN '.hastate.active.count' THEN CASE
            WHEN value = 0 THEN 'no_active_namenode' WHEN value > 1 THEN 'many_active_namenodes' END
        WHEN 'hadoop.resourcemanager.hastate.active.count' THEN CASE
            WHEN value = 0 THEN 'no_active_manager' WHEN value > 1 THEN 'many_active_managers' END
        END AS rule_name
    FROM finite_readings
    WHERE rule_name IS NOT NULL
), kept(rule_name, site, host, place, ts) AS (
    SELECT rule_name, site, host, min(place), min(ts) FROM hits GROUP BY ALL
    UNION ALL
    SELECT rule_name, site, host, min(h.place), min(h.ts)
    FROM kept k JOIN hits h USING (rule_name, site, host)
    WHERE h.ts >= k.ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT rule_name, event_id, site, host, metric, ts, value FROM hits SEMI JOIN kept USING (place)
