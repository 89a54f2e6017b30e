-- Readings that another name node soon leads by 100; alerts are at least ten minutes apart.
WITH RECURSIVE paired AS (
    SELECT a.event_id AS first_id, b.event_id AS second_id, site, cluster, a.host AS behind_host,
        b.host AS ahead_host, a.value AS behind_txid, b.value AS ahead_txid, b.ts
    FROM finite_readings a JOIN finite_readings b USING (site, cluster, metric)
    WHERE metric = 'hadoop.namenode.journaltransaction.lastappliedorwrittentxid'
        AND b.place > a.place AND b.ts <= a.ts + INTERVAL 5 MINUTE AND b.host <> a.host
        AND trunc(b.value) - trunc(a.value) >= 100
    QUALIFY b.place = min(b.place) OVER (PARTITION BY a.event_id)
), kept(site, cluster, first_id, ts) AS (
    SELECT site, cluster, arg_min(first_id, (ts, second_id, first_id)), min(ts)
    FROM paired
    GROUP BY ALL
    UNION ALL
    SELECT site, cluster, arg_min(p.first_id, (p.ts, p.second_id, p.first_id)), min(p.ts)
    FROM kept k JOIN paired p USING (site, cluster)
    WHERE p.ts >= k.ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT *, first_id IN (SELECT first_id FROM kept) AS alerted FROM paired
