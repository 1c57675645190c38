-- unstated: predicted_hours, predicted_days, next_cleaning_approx, urgency
-- unstated: machine_mae, machine_rmse
WITH tested AS (
    SELECT machine_id, count(*)::INTEGER AS machine_test_rows
    FROM cleaning_features
    WHERE split = 'test'
    GROUP BY ALL
)
SELECT machine_id, last_cleaning_date, days_since_last_cleaning,
    TIMESTAMP '2023-03-12 02:00:00' AS prediction_run_date, machine_test_rows
FROM cleaning_scoring_rows
LEFT JOIN tested USING (machine_id)
WHERE EXISTS (SELECT * FROM cleaning_features WHERE split = 'train')
