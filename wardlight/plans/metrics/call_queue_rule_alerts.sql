-- A mean call queue over 100 in three kinds of window, and jumps from under 50 to over 200.
WITH queue AS (
    SELECT *, to_json({site: site, host: host})::VARCHAR AS group_key,
        (row_number() OVER (PARTITION BY site, host ORDER BY place) - 1) // 10 AS batch_no
    FROM finite_readings
    WHERE metric = 'hadoop.namenode.rpc.callqueuelength'
)
SELECT 'busy_five_minutes' AS rule_name, group_key, r.ts, r.event_id
FROM queue r JOIN queue w USING (group_key)
WHERE w.place <= r.place AND w.ts > r.ts - INTERVAL 5 MINUTE
GROUP BY group_key, r.ts, r.event_id
HAVING avg(w.value) > 100
UNION ALL
SELECT 'busy_ten_readings', group_key, min(ts), arg_max(event_id, place)
FROM queue
GROUP BY group_key, batch_no
HAVING count(*) = 10 AND avg(value) > 100
UNION ALL
SELECT 'busy_on_arrival', group_key, time_bucket(INTERVAL 10 MINUTE, received_at),
    arg_max(event_id, (received_at, event_id))
FROM queue
GROUP BY ALL
HAVING avg(value) > 100
UNION ALL
SELECT DISTINCT 'spike', group_key, calm.ts, calm.event_id
FROM queue calm JOIN queue peak USING (group_key)
WHERE calm.value < 50 AND peak.value > 200 AND peak.place > calm.place
    AND peak.ts <= calm.ts + INTERVAL 2 MINUTE
