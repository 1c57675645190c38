-- Every machine and code that a fact holds, once per fact and column.
WITH held AS (
    SELECT 'Product_History' AS category, date_key, unnest([
        ['machine_id', 'machine', machine_id::VARCHAR],
        ['prod_type', 'product', prod_type::VARCHAR],
        ['bean_hopper', 'hopper', nullif(bean_hopper, 255)::VARCHAR],
        ['stopped', 'stop', stopped::VARCHAR]
    ]) AS item FROM gold_production_load
    UNION ALL SELECT 'Cleaning_History', date_key, unnest([
        ['machine_id', 'machine', machine_id::VARCHAR],
        ['powder_clean_status', 'powder', powder_clean_status::VARCHAR],
        ['tabs_status_left', 'tabs', tabs_status_left::VARCHAR],
        ['tabs_status_right', 'tabs', tabs_status_right::VARCHAR],
        ['detergent_status_left', 'detergent', detergent_status_left::VARCHAR],
        ['detergent_status_right', 'detergent', detergent_status_right::VARCHAR]
    ]) FROM gold_cleaning_load
    UNION ALL SELECT 'Rinse_History', date_key, unnest([
        ['machine_id', 'machine', machine_id::VARCHAR],
        ['rinse_type', 'rinse', rinse_type::VARCHAR],
        ['status_left', 'flow', status_left::VARCHAR],
        ['status_right', 'flow', status_right::VARCHAR],
        ['nozzle_status_left', 'flow', nozzle_status_left::VARCHAR],
        ['nozzle_status_right', 'flow', nozzle_status_right::VARCHAR]
    ]) FROM gold_rinse_load
    UNION ALL SELECT 'Info_Message_History', date_key, unnest([
        ['machine_id', 'machine', machine_id::VARCHAR],
        ['alert_code', 'alert', alert_code]
    ]) FROM gold_alerts_load
)
SELECT category, date_key, item[1] AS column_name, item[2] AS dimension, item[3] AS code
FROM held
WHERE code IS NOT NULL
