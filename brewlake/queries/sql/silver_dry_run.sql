SELECT feed_id, manifest_name, entry_no, category, bronze_name,
    CASE
        WHEN required IS NULL THEN 'unknown_category'
        WHEN file_time IS NULL THEN 'error'
        WHEN is_cleaned THEN 'skip'
        ELSE 'clean'
    END AS action,
    if(action IN ('skip', 'clean'), file_time::DATE, NULL) AS file_date
FROM manifest_entries
LEFT JOIN log_schemas USING (category)
LEFT JOIN file_times ON name = bronze_name
LEFT JOIN done_files USING (feed_id, category, bronze_name)
WHERE NOT is_done
