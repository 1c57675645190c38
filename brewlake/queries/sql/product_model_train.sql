-- unstated: predicted
SELECT machine_id, prod_type, event_date, tier, target_7d,
    avg(target_7d) FILTER (split = 'train') OVER (PARTITION BY tier) AS baseline
FROM product_features
QUALIFY split = 'test' AND baseline IS NOT NULL
