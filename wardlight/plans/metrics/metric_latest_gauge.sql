-- The last reading of every series.
SELECT site, host, metric, event_id, ts, value
FROM finite_readings
QUALIFY place = max(place) OVER (PARTITION BY site, host, metric)
