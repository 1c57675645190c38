-- The distinct alert lines of each file.
SELECT origin, category, feed_id, source_file,
    row_number() OVER (PARTITION BY origin, feed_id, source_file ORDER BY line_no)::INTEGER
        AS source_row_number,
    * EXCLUDE (origin, category, feed_id, source_file, line_no, file_timestamp),
    nullif(nullif(regexp_extract(number, '[A-Za-z]+'), ''), 'nan') AS message_prefix,
    try_cast(regexp_extract(number, '^[^A-Za-z]*[A-Za-z]+-?(\d+)', 1) AS INTEGER) AS message_code,
    file_timestamp
FROM (
    SELECT origin, category, feed_id, source_file, file_timestamp, min(line_no) AS line_no,
        c['machine_id'].id AS machine_id,
        c['timestamp'].moment AS event_time,
        c['number'].text AS number,
        c['typography'].text AS typography,
        c['type_number'].whole AS type_number
    FROM typed_lines
    WHERE category = 'Info_Message_History'
    GROUP BY ALL
)
