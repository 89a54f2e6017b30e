-- Failovers and losses of data nodes; alerts are at least ten minutes apart per rule and host.
WITH RECURSIVE paired AS (
    SELECT if(metric LIKE '%.hastate', 'ha_flip', 'node_drop') AS rule_name, a.event_id AS first_id,
        b.event_id AS second_id, site, host, b.ts, a.value AS old_value, b.value AS new_value
    FROM finite_readings a JOIN finite_readings b USING (site, host, metric)
    WHERE b.place > a.place AND b.ts <= a.ts + INTERVAL 10 MINUTE AND CASE metric
        WHEN 'hadoop.namenode.fsnamesystem.hastate' THEN trunc(a.value) <> trunc(b.value)
        WHEN 'hadoop.namenode.fsnamesystemstate.numlivedatanodes'
            THEN trunc(a.value) - trunc(b.value) >= 5 AND b.ts <= a.ts + INTERVAL 5 MINUTE END
    QUALIFY b.place = min(b.place) OVER (PARTITION BY a.event_id)
), kept(rule_name, site, host, first_id, ts) AS (
    SELECT rule_name, site, host, arg_min(first_id, (ts, second_id, first_id)), min(ts)
    FROM paired
    GROUP BY ALL
    UNION ALL
    SELECT rule_name, site, host, arg_min(p.first_id, (p.ts, p.second_id, p.first_id)), min(p.ts)
    FROM kept k JOIN paired p USING (rule_name, site, host)
    WHERE p.ts >= k.ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT *, first_id IN (SELECT first_id FROM kept) AS alerted FROM paired
