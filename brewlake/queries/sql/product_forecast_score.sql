-- unstated: predicted_count, combo_mae, combo_rmse
WITH tested AS (
    SELECT machine_id, prod_type, count(*) FILTER (split = 'test')::INTEGER AS combo_test_weeks
    FROM product_features
    GROUP BY ALL
)
SELECT machine_id, prod_type, label AS prod_type_name, tier, week_start, week_end, last_7d_actual,
    days_since_active, combo_test_weeks, TIMESTAMP '2023-03-12 04:00:00' AS prediction_run_date
FROM product_scoring_rows
JOIN tested USING (machine_id, prod_type)
LEFT JOIN code_catalog ON dimension = 'product' AND code = prod_type::VARCHAR
WHERE tier IN (SELECT tier FROM product_features WHERE split = 'train')
