SELECT *,
    lag(products, 1) OVER series AS lag_1,
    lag(products, 2) OVER series AS lag_2,
    lag(products, 3) OVER series AS lag_3,
    lag(products, 7) OVER series AS lag_7,
    lag(products, 14) OVER series AS lag_14,
    avg(products) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d,
    avg(products) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_14d,
    avg(products) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d,
    lag_7 AS same_day_last_week,
    lag(products, 365) OVER series AS same_day_last_year,
    sum(products) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT AS last_7d_total,
    lag_1 - rolling_7d AS trend,
    isodow(event_date)::INTEGER - 1 AS day_of_week,
    (day_of_week >= 5)::INTEGER AS is_weekend,
    week(event_date)::INTEGER AS week_of_year,
    month(event_date)::INTEGER AS month,
    quarter(event_date)::INTEGER AS quarter,
    if(count(*) OVER next_week = 7, sum(products) OVER next_week, NULL)::BIGINT AS target_7d,
    CASE WHEN prod_type IN (1, 2, 3, 5, 8, 10, 11, 12, 13) THEN 'HIGH'
        WHEN prod_type IN (9, 14, 15, 16, 17) THEN 'LOW' END AS tier,
    CASE WHEN tier IS NULL OR target_7d IS NULL THEN NULL
        WHEN year(event_date) IN (2020, 2021) THEN 'train'
        WHEN year(event_date) = 2022 THEN 'test' END AS split
FROM product_daily_counts
WINDOW series AS (PARTITION BY machine_id, prod_type ORDER BY event_date),
    next_week AS (series ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
