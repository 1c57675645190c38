SELECT prediction_run_date, machine_id, prod_type, machine_key, tier, week_start, week_end,
    predicted_count, if(isnan(combo_mae), NULL, combo_mae) AS combo_mae,
    if(isnan(combo_rmse), NULL, combo_rmse) AS combo_rmse, combo_test_weeks, delivered_at
FROM product_forecasts
JOIN current_machines USING (machine_id)
ANTI JOIN (SELECT * FROM forecast_key_validation WHERE forecast = 'product') USING (delivered_at)
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY prediction_run_date)
