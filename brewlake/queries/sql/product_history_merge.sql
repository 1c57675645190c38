SELECT machine_id, event_time, prod_type,
    if(min(file_timestamp) < TIMESTAMP '2023-01-01', 1, 2) AS merge_run
FROM silver_product_clean
WHERE machine_id IS NOT NULL AND event_time IS NOT NULL AND prod_type IS NOT NULL
GROUP BY ALL
