WITH written AS (
    SELECT feed_id, source_file AS file_name, count(*) AS kept
    FROM all_candidates
    WHERE origin = 'share'
    GROUP BY ALL
),
files AS (
    SELECT *, file_name AS bronze_name,
        [needed FOR needed IN required IF NOT list_contains(header, needed)] AS lacking
    FROM opened_share_files
)
SELECT feed_id, file_name, category, file_time::DATE AS file_date,
    CASE
        WHEN file_time IS NULL THEN 'bad_name'
        WHEN is_cleaned THEN 'skipped'
        WHEN NOT is_readable THEN 'unreadable'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        ELSE 'cleaned'
    END AS outcome,
    if(outcome = 'missing_columns', array_to_string(lacking, ','), NULL) AS missing,
    if(outcome = 'cleaned', len(lines), NULL) AS lines_read,
    if(outcome = 'cleaned', coalesce(kept, 0), NULL) AS rows_written
FROM files
LEFT JOIN file_times ON name = file_name
LEFT JOIN done_files USING (feed_id, category, bronze_name)
LEFT JOIN written USING (feed_id, file_name)
