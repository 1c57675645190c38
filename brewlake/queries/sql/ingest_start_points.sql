WITH newest AS (
    SELECT feed_id, category, max(bronze_name) AS newest_file FROM manifest_entries GROUP BY ALL
),
channels AS (
    SELECT DISTINCT feed_id, unnest((SELECT list(category) FROM log_schemas)) AS category
    FROM share_files
)
SELECT feed_id, category,
    coalesce(saved.strict_time, landed.strict_time, TIMESTAMP '2023-02-20') AS start_time,
    CASE
        WHEN saved.strict_time IS NOT NULL THEN 'state'
        WHEN landed.strict_time IS NOT NULL THEN 'local_folder'
        ELSE 'default_seed'
    END AS start_source,
    newest_file
FROM channels
LEFT JOIN ingest_state USING (feed_id, category)
LEFT JOIN newest USING (feed_id, category)
LEFT JOIN file_times saved ON saved.name = watermark_files[1]
LEFT JOIN file_times landed ON landed.name = newest_file
