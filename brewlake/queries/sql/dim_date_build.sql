SELECT DISTINCT date_key,
    make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS full_date,
    year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month,
    monthname(full_date) AS month_name, quarter(full_date)::INTEGER AS quarter,
    week(full_date)::INTEGER AS week_iso, day(full_date)::INTEGER AS day_of_month,
    isodow(full_date)::INTEGER AS day_of_week, dayname(full_date) AS day_name,
    day_of_week >= 6 AS is_weekend
FROM fact_references
