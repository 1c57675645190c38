SELECT feed_id, source_file, source_row_number, machine_id, machine_name,
    coalesce(source_timestamp_end, source_timestamp_start)::DATE AS full_date,
    strftime(coalesce(source_timestamp_end, source_timestamp_start), '%H:%M:00') AS full_time,
    source_timestamp_start, source_timestamp_end, duration_sec, machine_type, milk_machine_type,
    powder_clean_status AS powder_status_code, p.label AS powder_status_name,
    tabs_status_left AS tabs_status_left_code, tl.label AS tabs_status_left_name,
    tabs_status_right AS tabs_status_right_code, tr.label AS tabs_status_right_name,
    detergent_status_left AS detergent_status_left_code, dl.label AS detergent_status_left_name,
    detergent_status_right AS detergent_status_right_code, dr.label AS detergent_status_right_name,
    COLUMNS('^milk_(pump|seq|temp|rpm)_')
FROM gold_cleaning_load
JOIN dim_machine_upsert USING (machine_id)
LEFT JOIN dim_code_upsert p ON p.dimension = 'powder' AND p.code = powder_clean_status::VARCHAR
LEFT JOIN dim_code_upsert tl ON tl.dimension = 'tabs' AND tl.code = tabs_status_left::VARCHAR
LEFT JOIN dim_code_upsert tr ON tr.dimension = 'tabs' AND tr.code = tabs_status_right::VARCHAR
LEFT JOIN dim_code_upsert dl
    ON dl.dimension = 'detergent' AND dl.code = detergent_status_left::VARCHAR
LEFT JOIN dim_code_upsert dr
    ON dr.dimension = 'detergent' AND dr.code = detergent_status_right::VARCHAR
