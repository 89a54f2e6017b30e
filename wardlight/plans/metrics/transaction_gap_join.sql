-- Other name nodes whose highest position in the last five minutes trails by over 100.
WITH positions AS (
    SELECT * FROM finite_readings
    WHERE metric = 'hadoop.namenode.journaltransaction.lastappliedorwrittentxid'
), spans AS (
    SELECT r.event_id, w.host AS other_host, site, cluster, r.host, r.ts, max(w.value) AS other_max
    FROM positions r JOIN positions w USING (site, cluster)
    WHERE w.ts <= r.ts AND w.ts > r.ts - INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT o.* EXCLUDE (other_max), own.other_max AS own_max, o.other_max,
    own.other_max - o.other_max AS gap
FROM spans o JOIN spans own ON own.event_id = o.event_id AND own.other_host = own.host
WHERE gap > 100
