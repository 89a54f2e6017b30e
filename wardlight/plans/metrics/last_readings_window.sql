-- Each reading with statistics of the last five of its series.
SELECT event_id, site, host, metric, ts, count(*) OVER recent AS readings,
    sum(value) OVER recent AS sum_value, avg(value) OVER recent AS avg_value,
    min(value) OVER recent AS min_value, max(value) OVER recent AS max_value
FROM finite_readings
WINDOW recent AS (PARTITION BY site, host, metric ORDER BY place ROWS 4 PRECEDING)
