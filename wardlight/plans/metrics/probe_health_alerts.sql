-- Threshold hits in the polled metrics, at least ten minutes apart per rule and host.
WITH RECURSIVE polled AS (
    SELECT site, host, metric, ts, value FROM jmx_metric_collection
    UNION ALL
    SELECT site, host, metric, ts, value FROM jmx_derived_metrics
), hits AS (
    SELECT CASE replace(metric, 'hadoop.namenode.', '.')
        WHEN '.dfs.missingblocks' THEN if(value >= 1, 'missing_blocks', NULL)
        WHEN '.fsnamesystemstate.fsstate' THEN if(value >= 1, 'safe_mode', NULL)
        WHEN '.fsnamesystemstate.capacityused' THEN if(value >= 1, 'capacity_used', NULL)
        WHEN '.dfs.lastcheckpointtime'
            THEN if(trunc(value) < epoch_us(ts - INTERVAL 5 HOUR) / 1000, 'stale_checkpoint', NULL)
        END AS rule_name, site, host, metric, ts
    FROM polled
    WHERE rule_name IS NOT NULL
    UNION ALL
    SELECT format(if(active_hosts = 0, 'no_active_{}', 'many_active_{}s'),
            replace(component, 'resource', '')),
        site, cluster, 'hadoop.' || component || '.hastate.active.count', minute_start
    FROM ha_state_counts
    WHERE active_hosts <> 1
), kept(rule_name, site, host, metric, ts) AS (
    SELECT rule_name, site, host, metric, min(ts) FROM hits GROUP BY ALL
    UNION ALL
    SELECT rule_name, site, host, metric, min(h.ts)
    FROM kept k JOIN hits h USING (rule_name, site, host, metric)
    WHERE h.ts >= k.ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT * FROM kept
