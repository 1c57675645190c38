-- unstated: machine_mae, machine_rmse, min_mae, max_mae, min_rmse, max_rmse
SELECT machine_id, count(*)::INTEGER AS machine_test_rows,
    avg(abs(hours_until_next - baseline)) AS baseline_mae,
    min(machine_test_rows) OVER () AS min_test_rows, max(machine_test_rows) OVER () AS max_test_rows
FROM cleaning_model_train
GROUP BY machine_id
