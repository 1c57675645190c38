SELECT machine_id, last_cleaning_date,
    (date_diff('second', last_cleaning_date, max(last_cleaning_date) OVER ()) // 86400)::INTEGER
        AS days_since_last_cleaning,
    hour(last_cleaning_date)::INTEGER AS hour_of_day,
    isodow(last_cleaning_date)::INTEGER - 1 AS day_of_week,
    month(last_cleaning_date)::INTEGER AS month,
    (day_of_week >= 5)::INTEGER AS is_weekend,
    rolling_avg_3, rolling_avg_5, cleaning_count
FROM last_cleanings
QUALIFY days_since_last_cleaning <= 30
