SELECT feed_id, source_file, source_row_number, machine_id, machine_name,
    source_timestamp::DATE AS full_date, strftime(source_timestamp, '%H:%M:00') AS full_time,
    source_timestamp,
    rinse_type AS rinse_code, r.label AS rinse_name, r.detail AS rinse_description,
    status_left AS flow_status_left_code, fl.label AS flow_status_left_name,
    status_right AS flow_status_right_code, fr.label AS flow_status_right_name,
    nozzle_status_left AS nozzle_status_left_code, nl.label AS nozzle_status_left_name,
    nozzle_status_right AS nozzle_status_right_code, nr.label AS nozzle_status_right_name,
    COLUMNS('flow_rate_|pump_pressure'), side_active
FROM gold_rinse_load
JOIN dim_machine_upsert USING (machine_id)
LEFT JOIN dim_code_upsert r ON r.dimension = 'rinse' AND r.code = rinse_type::VARCHAR
LEFT JOIN dim_code_upsert fl ON fl.dimension = 'flow' AND fl.code = status_left::VARCHAR
LEFT JOIN dim_code_upsert fr ON fr.dimension = 'flow' AND fr.code = status_right::VARCHAR
LEFT JOIN dim_code_upsert nl ON nl.dimension = 'flow' AND nl.code = nozzle_status_left::VARCHAR
LEFT JOIN dim_code_upsert nr ON nr.dimension = 'flow' AND nr.code = nozzle_status_right::VARCHAR
