SELECT feed_id, category, file_name AS source_name,
    if(status = 'changed', file_name[:-5] || '__' || sha1(source_path)[:8] || '.dat', file_name)
        AS bronze_name,
    status = 'changed' AS renamed, size_bytes, modified_at
FROM first_run_hits
WHERE status != 'unchanged'
