SELECT feed_id, source_file, source_row_number, machine_id, machine_name, location,
    source_timestamp::DATE AS full_date, strftime(source_timestamp, '%H:%M:00') AS full_time,
    source_timestamp, prod_type, p.label AS product_name, p.detail AS product_category,
    p.coffee_amount, p.water_amount, p.milk_amount,
    nullif(bean_hopper, 255) AS hopper_code,
    coalesce(h.label, 'Hopper ' || hopper_code) AS hopper_name,
    stopped AS stop_code, coalesce(s.label, 'Code ' || stopped) AS stop_reason,
    CASE outlet_side WHEN 0 THEN 'Left' WHEN 1 THEN 'Right' ELSE 'Unknown' END AS outlet_side_name,
    CASE is_double WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'Unknown' END AS is_double_name,
    COLUMNS('^press_|^grind_|_(sec|ticks|c|bar)$'), is_coffee_extraction, is_milk_event
FROM gold_production_load
JOIN dim_machine_upsert USING (machine_id)
LEFT JOIN gold_bootstrap p ON p.dimension = 'product' AND p.code = prod_type::VARCHAR
LEFT JOIN gold_bootstrap h ON h.dimension = 'hopper' AND h.code = nullif(bean_hopper, 255)::VARCHAR
LEFT JOIN gold_bootstrap s ON s.dimension = 'stop' AND s.code = stopped::VARCHAR
