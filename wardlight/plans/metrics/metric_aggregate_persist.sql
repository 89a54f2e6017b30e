-- Each reading with the mean of its series over the ten minutes up to it.
SELECT r.event_id, site, host, metric, r.ts, min(w.ts) AS window_start, count(*) AS readings,
    avg(w.value) AS avg_value
FROM finite_readings r JOIN finite_readings w USING (site, host, metric)
WHERE w.place <= r.place AND w.ts > r.ts - INTERVAL 10 MINUTE
GROUP BY ALL
