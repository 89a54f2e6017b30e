-- Command counts per user and active minute, in feature order.
SELECT site, user_name, period_start, list(calls ORDER BY feature) AS features
FROM command_counts
GROUP BY ALL
