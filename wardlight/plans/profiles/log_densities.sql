-- Every vector of a trained user: its log density, any breach, and the command that stands out.
SELECT site, user_name, period_start,
    period_start < TIMESTAMPTZ '2024-03-09 00:00:00+00' AS is_training,
    sum(CASE WHEN low_variance THEN 0 ELSE
        -pow((calls - mean_count) / stddev_count, 2) / 2 / ln(10)
        - log10(stddev_count * sqrt(2 * pi())) END) AS log_density,
    bool_or(low_variance AND calls > mean_count) AS breach,
    arg_max(cmd, feature) FILTER (
        (low_variance AND calls > mean_count) OR calls > mean_count + 2 * stddev_count + 1e-9
    ) AS unusual_cmd
FROM command_counts JOIN profile_statistics USING (site, user_name, cmd)
GROUP BY ALL
