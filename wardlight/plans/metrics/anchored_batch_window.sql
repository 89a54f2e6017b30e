-- Closed ten-minute batches, each anchored at the reading that closed the one before.
WITH RECURSIVE anchors(site, host, metric, anchor_ts, closed_ts) AS (
    SELECT site, host, metric, NULL::TIMESTAMPTZ, min(ts) FROM finite_readings GROUP BY ALL
    UNION ALL
    SELECT site, host, metric, a.closed_ts, min(r.ts)
    FROM anchors a JOIN finite_readings r USING (site, host, metric)
    WHERE r.ts >= a.closed_ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT site, host, metric, anchor_ts, closed_ts, count(*) AS readings, avg(value) AS avg_value,
    max(value) AS max_value
FROM anchors JOIN finite_readings USING (site, host, metric)
WHERE ts >= anchor_ts AND ts < closed_ts
GROUP BY ALL
