SELECT p.machine_id,
    row_number() OVER (ORDER BY predicted_hours NULLS LAST, p.machine_id) AS priority,
    machine_name, location, prediction_run_date, last_cleaning_date, predicted_hours,
    next_cleaning_approx, urgency
FROM cleaning_forecast_publish p
JOIN dim_machine USING (machine_key)
WHERE prediction_run_date = (SELECT max(prediction_run_date) FROM cleaning_forecast_publish)
