SELECT prediction_run_date, machine_id, machine_key, last_cleaning_date,
    if(isnan(predicted_hours), NULL, predicted_hours) AS predicted_hours,
    round_even(try_cast((span / 24)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS predicted_days,
    last_cleaning_date + to_seconds(round(span * 3600)) AS next_cleaning_approx,
    CASE WHEN span <= 24 THEN 'URGENT' WHEN span <= 72 THEN 'SOON' WHEN span <= 168 THEN 'OK'
        WHEN span > 168 THEN 'FINE' END AS urgency,
    if(isnan(machine_mae), NULL, machine_mae) AS machine_mae,
    if(isnan(machine_rmse), NULL, machine_rmse) AS machine_rmse, machine_test_rows, delivered_at
FROM (
    SELECT *, if(isfinite(predicted_hours), predicted_hours, NULL) AS span FROM cleaning_forecasts
)
JOIN current_machines USING (machine_id)
ANTI JOIN (SELECT * FROM forecast_key_validation WHERE forecast = 'cleaning') USING (delivered_at)
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY prediction_run_date)
