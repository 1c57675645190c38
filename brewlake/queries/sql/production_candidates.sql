-- Drink rows in the shape of their facts. Rows of one machine with an equal event are one fact.
SELECT origin, category, feed_id, source_file, source_row_number, file_timestamp, machine_id,
    event_time AS moment, event_time, prod_type::VARCHAR AS event_code,
    struct_pack(
        source_timestamp := event_time, prod_type, bean_hopper, stopped, outlet_side,
        is_double := double_prod, press_before, press_after, press_final,
        grind_time_sec := grind_time, extraction_time_sec := ext_time, milk_time_sec := milk_time,
        water_qnty_ticks := water_qnty, water_temp_c := water_temp, milk_temp_c := milk_temp,
        boiler_temp_c := boiler_temp, steam_pressure_bar := steam_pressure, grind_adjust_right,
        grind_adjust_left, is_coffee_extraction, is_milk_event
    ) AS fact,
    (event_time, prod_type, bean_hopper, stopped, outlet_side, double_prod, [
        round(measure, 8) + 0 FOR measure IN [
            press_before, press_after, press_final, grind_time, ext_time, milk_time, water_qnty,
            water_temp, milk_temp, boiler_temp, steam_pressure, grind_adjust_right,
            grind_adjust_left
        ]
    ])::VARCHAR AS event
FROM product_rows
