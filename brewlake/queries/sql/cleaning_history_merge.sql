SELECT machine_id, timestamp_start,
    if(min(file_timestamp) < TIMESTAMP '2023-01-01', 1, 2) AS merge_run
FROM silver_cleaning_clean
WHERE machine_id IS NOT NULL AND timestamp_start IS NOT NULL
GROUP BY ALL
