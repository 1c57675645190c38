-- The distinct drink lines of each file.
SELECT origin, category, feed_id, source_file,
    row_number() OVER (PARTITION BY origin, feed_id, source_file ORDER BY line_no)::INTEGER
        AS source_row_number,
    * EXCLUDE (origin, category, feed_id, source_file, line_no, file_timestamp),
    coalesce(water_qnty > 0 AND (press_before > 0 OR press_after > 0), false)::INTEGER
        AS is_coffee_extraction,
    coalesce(milk_temp > 0 OR steam_pressure > 0, false)::INTEGER AS is_milk_event,
    file_timestamp
FROM (
    SELECT origin, category, feed_id, source_file, file_timestamp, min(line_no) AS line_no,
        c['machine_id'].id AS machine_id,
        c['timestamp'].moment AS event_time,
        c['press_before'].number AS press_before,
        c['press_after'].number AS press_after,
        c['press_final'].number AS press_final,
        c['grind_time'].number AS grind_time,
        c['ext_time'].number AS ext_time,
        c['water_qnty'].number AS water_qnty,
        c['water_temp'].number AS water_temp,
        c['prod_type'].whole AS prod_type,
        c['double_prod'].whole AS double_prod,
        c['bean_hopper'].whole AS bean_hopper,
        c['outlet_side'].whole AS outlet_side,
        c['stopped'].whole AS stopped,
        c['milk_temp'].number AS milk_temp,
        c['steam_pressure'].number AS steam_pressure,
        c['grind_adjust_left'].number AS grind_adjust_left,
        c['grind_adjust_right'].number AS grind_adjust_right,
        c['milk_time'].number AS milk_time,
        c['boiler_temp'].number AS boiler_temp
    FROM typed_lines
    WHERE category = 'Product_History'
    GROUP BY ALL
)
