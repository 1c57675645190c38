SELECT category, feed_id, file_name AS source_file,
    if(header IS NULL, 'no_header', 'too_many_cells') AS reason
FROM opened_share_files
WHERE NOT is_readable
