SELECT category, key AS column_name, count(*) AS checked, 0::BIGINT AS violations
FROM (
    SELECT category, unnest(CASE column_name
        WHEN 'machine_id' THEN ['machine_key', 'date_key', 'time_key', 'source_row_hash']
        WHEN 'prod_type' THEN ['product_key']
        WHEN 'bean_hopper' THEN ['hopper_key']
        WHEN 'stopped' THEN ['stop_key']
        WHEN 'powder_clean_status' THEN ['powder_status_key']
        WHEN 'status_left' THEN ['flow_status_left_key']
        WHEN 'status_right' THEN ['flow_status_right_key']
        WHEN 'alert_code' THEN ['alert_type_key']
        ELSE [column_name || '_key']
    END) AS key
    FROM fact_references
)
GROUP BY category, key
