SELECT prediction_run_date, urgency,
    list_position(['URGENT', 'SOON', 'OK', 'FINE'], urgency) AS urgency_order, count(*) AS machines,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY prediction_run_date) AS share_pct
FROM cleaning_forecast_publish
WHERE urgency IS NOT NULL
GROUP BY prediction_run_date, urgency
