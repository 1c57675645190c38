WITH bronze AS (
    SELECT category, feed_id, count(*) AS raw_lines, count(*) - count(file_time) AS bad_name_lines
    FROM landed_lines
    LEFT JOIN file_times ON name = source_file
    GROUP BY ALL
)
SELECT category, feed_id, raw_lines, bad_name_lines,
    raw_lines - bad_name_lines - count(source_file) AS repeated_lines,
    count(source_file) AS silver_rows,
    count(*) FILTER (reason LIKE 'no%') AS rejected_rows,
    count(*) FILTER (reason LIKE 'duplicate%') AS duplicate_rows,
    count(source_file) - count(reason) AS facts
FROM bronze
LEFT JOIN silver_row_fates USING (category, feed_id)
GROUP BY category, feed_id, raw_lines, bad_name_lines
