-- Statistics of all finite packed points.
SELECT metric, coalesce(site, 'unassigned') AS site,
    coalesce(application, 'unassigned') AS application, count(*) AS samples,
    sum(value) AS sum_value, avg(value) AS avg_value, min(value) AS min_value,
    max(value) AS max_value
FROM metric_series, unnest(points) AS packed(value)
WHERE isfinite(value)
GROUP BY 1, 2, 3
