WITH facts AS (
    SELECT 'product' AS history, machine_id, [machine_id, prod_type] AS pair, event_time AS moment
    FROM product_history_merge
    WHERE prod_type NOT IN (0, 4, 6, 7)
    UNION ALL BY NAME
    SELECT 'cleaning' AS history, machine_id, [machine_id] AS pair, timestamp_start AS moment
    FROM cleaning_history_merge
    UNION ALL BY NAME
    SELECT 'product' AS history, target_7d::DOUBLE AS target, split FROM product_features
    UNION ALL BY NAME
    SELECT 'cleaning' AS history, hours_until_next AS target, split FROM cleaning_features
    UNION ALL BY NAME
    SELECT unnest(['product', 'cleaning']) AS history
)
SELECT history, count(moment) AS history_rows, count(DISTINCT machine_id) AS machines,
    count(DISTINCT pair) AS series, min(moment) AS first_time, max(moment) AS last_time,
    count(target) AS target_rows, avg(target) AS target_mean, min(target) AS target_min,
    max(target) AS target_max, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows
FROM facts
GROUP BY ALL
