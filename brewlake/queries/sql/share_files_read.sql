SELECT feed_id, file_name, line_no, category,
    [line[list_position(header, name)] FOR name IN names] AS cells
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM opened_share_files
    WHERE is_readable
)
