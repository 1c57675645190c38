SELECT machine_id, date_key, time_key, source_timestamp, prod_type, bean_hopper, stopped,
    outlet_side, is_double, round(COLUMNS('^press_|^grind_|_(sec|ticks|c|bar)$'), 8) + 0,
    is_coffee_extraction, is_milk_event
FROM gold_production_load
