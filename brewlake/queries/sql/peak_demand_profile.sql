WITH drinks AS (
    SELECT machine_id, isodow(source_timestamp) >= 6 AS is_weekend,
        strftime(time_bucket(INTERVAL 30 MINUTE, source_timestamp), '%X') AS thirty_min_group,
        count(DISTINCT date_key) OVER (PARTITION BY machine_id, is_weekend) AS active_days
    FROM gold_production_load
)
SELECT machine_id, is_weekend, thirty_min_group, count(*) AS products,
    count(*) / active_days AS per_active_day,
    1 = rank() OVER (PARTITION BY machine_id, is_weekend ORDER BY count(*) DESC, thirty_min_group)
        AS is_peak
FROM drinks
GROUP BY machine_id, is_weekend, thirty_min_group, active_days
