-- The lines of files with a file time. c maps each column name to its cell's readings.
SELECT origin, category, feed_id, source_file, line_no, file_time AS file_timestamp,
    map_from_entries(list((
        column_name, {'text': text, 'number': number, 'whole': whole, 'id': id, 'moment': moment}
    ))) AS c
FROM typed_cells
JOIN file_times ON name = source_file
GROUP BY ALL
