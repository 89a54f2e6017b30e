-- Errors that are at least their user's third within 24 hours.
WITH errors AS MATERIALIZED (
    SELECT event_id, user_id, ts, row_number() OVER (ORDER BY ts, event_id) AS place
    FROM events
    WHERE event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT e.event_id, user_id, e.ts, count(*) AS error_count
FROM errors e JOIN errors w USING (user_id)
WHERE w.place <= e.place AND w.ts > e.ts - INTERVAL 24 HOUR
GROUP BY e.place, e.event_id, user_id, e.ts
HAVING count(*) >= 3
