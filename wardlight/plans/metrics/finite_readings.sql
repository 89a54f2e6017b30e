-- Metric messages with a finite value, once each, numbered in the order of their times.
SELECT *, row_number() OVER (ORDER BY ts, event_id) AS place
FROM (SELECT DISTINCT * FROM metric_events WHERE isfinite(value))
