SELECT a.machine_id, source_timestamp AS prompted_at, min(source_timestamp_start) AS cleaned_at,
    date_diff('second', prompted_at, cleaned_at) AS wait_seconds
FROM gold_alerts_load a
LEFT JOIN gold_cleaning_load c
    ON c.machine_id = a.machine_id AND source_timestamp_start >= source_timestamp
WHERE alert_code = 'S-017'
GROUP BY a.machine_id, source_timestamp
