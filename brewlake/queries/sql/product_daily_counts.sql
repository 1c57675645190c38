SELECT machine_id, prod_type, event_time::DATE AS event_date, count(*) AS products
FROM product_history_merge
WHERE prod_type NOT IN (0, 4, 6, 7)
GROUP BY ALL
