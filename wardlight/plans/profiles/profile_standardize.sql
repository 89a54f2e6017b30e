-- Training vectors as z-scores.
SELECT site, user_name, period_start,
    list(if(stddev_count = 0, 0, (calls - mean_count) / stddev_count) ORDER BY feature) AS z_scores
FROM command_counts JOIN profile_statistics USING (site, user_name, cmd)
WHERE period_start < TIMESTAMPTZ '2024-03-09 00:00:00+00'
GROUP BY ALL
