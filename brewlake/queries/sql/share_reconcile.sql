SELECT f.feed_id, file_name, f.category, file_time,
    CASE
        WHEN count(e.bronze_name) = 0 THEN 'new'
        WHEN bool_or(e.size_bytes = f.size_bytes AND e.source_lastwrite_utc = f.modified_at)
            THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    CASE
        WHEN file_time <= start_time THEN 'behind'
        WHEN file_time > TIMESTAMP '2023-03-12 11:59:00' THEN 'too_young'
        ELSE 'ahead'
    END AS timing,
    timing = 'behind' AND status != 'unchanged' AS missed
FROM regular_share_files f
JOIN ingest_start_points USING (feed_id, category)
LEFT JOIN manifest_entries e
    ON e.feed_id = f.feed_id AND e.category = f.category AND e.bronze_name = file_name
GROUP BY f.feed_id, file_name, f.category, file_time, start_time, source_path
