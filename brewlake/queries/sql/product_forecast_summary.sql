SELECT prediction_run_date, prod_type, tier, label AS prod_type_name, count(*) AS machines,
    sum(predicted_count)::BIGINT AS total_pred, avg(predicted_count) AS avg_per_machine,
    avg(combo_mae) AS avg_combo_mae
FROM product_forecast_publish
LEFT JOIN code_catalog ON dimension = 'product' AND code = prod_type::VARCHAR
GROUP BY ALL
