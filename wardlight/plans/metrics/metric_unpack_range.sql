-- The points of one packed metric in a range of time.
WITH unpacked AS (
    SELECT row_id, (place - 1)::INT AS point_no, site, application, host,
        ts + to_minutes(place - 1) AS ts, value
    FROM metric_series, unnest(points) WITH ORDINALITY AS packed(value, place)
    WHERE metric = 'event.count' AND value IS NOT NULL
)
SELECT *
FROM unpacked
WHERE ts >= TIMESTAMPTZ '2024-03-05 12:30:00+00' AND ts < TIMESTAMPTZ '2024-03-09 12:30:00+00'
