SELECT category, feed_id, source_file, count(*) AS silver_rows,
    count(*) FILTER (machine_id IS NULL) AS null_machine,
    count(*) FILTER (event_time IS NULL) AS null_time,
    count(*) FILTER (lacks_code) AS null_code,
    count(*) FILTER (machine_id IS NULL OR event_time IS NULL OR lacks_code) AS failing_rows
FROM (
    SELECT *, event_code IS NULL AND category != 'Cleaning_History' AS lacks_code
    FROM all_candidates
)
WHERE origin = 'history'
GROUP BY ALL
HAVING failing_rows > 0
