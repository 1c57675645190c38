WITH named AS (
    SELECT 'product' AS forecast, delivered_at, 'machine_id' AS key_name,
        machine_id AS missing_value
    FROM product_forecasts
    UNION ALL SELECT 'product', delivered_at, 'prod_type', prod_type FROM product_forecasts
    UNION ALL SELECT 'cleaning', delivered_at, 'machine_id', machine_id FROM cleaning_forecasts
)
SELECT *, count(*) AS forecast_rows
FROM named
WHERE if(
    key_name = 'machine_id',
    missing_value NOT IN (SELECT machine_id FROM current_machines),
    missing_value::VARCHAR NOT IN (SELECT code FROM gold_bootstrap WHERE dimension = 'product')
)
GROUP BY ALL
