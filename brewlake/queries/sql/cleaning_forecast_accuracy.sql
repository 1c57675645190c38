WITH compared AS (
    SELECT f.machine_id, (epoch(timestamp_start) - epoch(last_cleaning_date)) / 3600 AS actual,
        abs(epoch(timestamp_start) - epoch(next_cleaning_approx)) / 3600 AS error
    FROM cleaning_forecast_publish f
    ASOF JOIN cleaning_history_merge h
        ON h.machine_id = f.machine_id AND last_cleaning_date < timestamp_start
    WHERE next_cleaning_approx IS NOT NULL
)
SELECT machine_id, count(*) AS forecasts, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
    100 * avg(error / greatest(actual, 1)) AS mape_pct,
    100 * avg((error <= 6)::INTEGER) AS within_6_pct,
    100 * avg((error <= 12)::INTEGER) AS within_12_pct,
    100 * avg((error <= 24)::INTEGER) AS within_24_pct,
    100 * avg((error <= 48)::INTEGER) AS within_48_pct
FROM compared
WHERE actual BETWEEN 0.1 AND 1440
GROUP BY ALL
