-- Every file name that starts with a real time. A strict time has no space before the clock.
SELECT name, file_time, CASE WHEN name[11] = '_' THEN file_time END AS strict_time
FROM (
    SELECT name, try_strptime(name[1:10] || name[12:19], '%Y-%m-%d%H_%M_%S') AS file_time
    FROM (
        SELECT source_file AS name FROM landed_lines
        UNION SELECT file_name FROM share_files
        UNION SELECT unnest([source_name, bronze_name]) FROM manifest_entries
        UNION SELECT watermark_files[1] FROM ingest_state
    )
    WHERE regexp_matches(name, '^\d{4}-\d\d-\d\d[_ ]\d\d_\d\d_\d\d-') AND name NOT LIKE '0000%'
)
WHERE file_time IS NOT NULL
