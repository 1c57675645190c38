SELECT feed_id, source_file, source_row_number, category, machine_id, event_time, event_code,
    file_timestamp
FROM all_candidates
WHERE origin = 'share'
