-- Call-queue readings as they enter and leave a count window and a time window.
WITH emitted AS (
    SELECT *, ts AS length_current, ts AS time_current, ts + INTERVAL 5 MINUTE AS time_expired,
        lead(ts, 3) OVER (PARTITION BY site, host ORDER BY place) AS length_expired
    FROM finite_readings
    WHERE metric = 'hadoop.namenode.rpc.callqueuelength'
)
SELECT split_part(event, '_', 1) AS window_kind, split_part(event, '_', 2) AS phase, event_id,
    site, host, emitted_at, value
FROM emitted
    UNPIVOT (emitted_at FOR event IN (length_current, length_expired, time_current, time_expired))
