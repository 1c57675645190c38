-- unstated: combo_mae, combo_rmse, min_mae, max_mae, min_rmse, max_rmse
SELECT machine_id, prod_type, tier, count(*)::INTEGER AS combo_test_weeks,
    avg(abs(target_7d - baseline)) AS baseline_mae
FROM product_model_train
GROUP BY ALL
