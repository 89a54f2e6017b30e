-- Later minutes that breach a habit or are less likely than all of training.
SELECT site, user_name, period_start, log_density, breach,
    breach OR log_density < min_log_density - 1e-6 AS anomaly,
    if(anomaly, unusual_cmd, NULL) AS blamed_cmd
FROM log_densities JOIN density_model_train USING (site, user_name)
WHERE NOT is_training
