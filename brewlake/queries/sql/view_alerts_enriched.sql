SELECT feed_id, source_file, source_row_number, machine_id, machine_name,
    source_timestamp::DATE AS full_date, strftime(source_timestamp, '%H:%M:00') AS full_time,
    source_timestamp, described.* EXCLUDE (is_new)
FROM gold_alerts_load
JOIN dim_machine_upsert USING (machine_id)
LEFT JOIN dim_alert_upsert described ON described.alert_code = gold_alerts_load.alert_code
