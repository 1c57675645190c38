WITH aged AS (
    SELECT *, (max(event_date) OVER () - event_date)::INTEGER AS age FROM product_features
)
SELECT machine_id, prod_type, tier, event_date AS last_active_date, age AS days_since_active,
    rolling_7d, rolling_30d, event_date + 1 AS week_start, event_date + 7 AS week_end,
    sum(if(age < 7, products, 0)) OVER series::BIGINT AS last_7d_actual
FROM aged
WHERE tier IS NOT NULL AND age <= 30
WINDOW series AS (PARTITION BY machine_id, prod_type)
QUALIFY age = min(age) OVER series
