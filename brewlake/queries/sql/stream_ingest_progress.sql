SELECT feed_id, category, count(*) AS entries, count(*) FILTER (NOT is_done) AS pending_entries,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(strict_time) AS watermark_time,
    max(copied_utc) AS last_copied_utc
FROM manifest_entries
LEFT JOIN file_times ON name = source_name
WHERE category IS NOT NULL
GROUP BY ALL
