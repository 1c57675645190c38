WITH compared AS (
    SELECT f.machine_id, f.prod_type, coalesce(sum(products), 0) AS actual,
        abs(actual - predicted_count)::DOUBLE AS error
    FROM product_forecast_publish f
    LEFT JOIN product_daily_counts d ON d.machine_id = f.machine_id AND d.prod_type = f.prod_type
        AND event_date BETWEEN week_start AND week_end
    WHERE week_end <= (SELECT max(event_date) FROM product_daily_counts)
    GROUP BY prediction_run_date, f.machine_id, f.prod_type, predicted_count
)
SELECT machine_id, prod_type, count(*) AS forecasts, avg(error) AS mae,
    sqrt(avg(error * error)) AS rmse, 100 * avg(error / greatest(actual, 1)) AS mape_pct,
    100 * avg((error <= 10)::INTEGER) AS within_10_pct,
    100 * avg((error <= 25)::INTEGER) AS within_25_pct,
    100 * avg((error <= 50)::INTEGER) AS within_50_pct,
    100 * avg((error <= 100)::INTEGER) AS within_100_pct
FROM compared
GROUP BY ALL
