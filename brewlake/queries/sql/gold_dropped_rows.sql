SELECT * EXCLUDE (kept), kept.feed_id AS kept_feed_id, kept.source_file AS kept_source_file,
    kept.source_row_number AS kept_row_number
FROM silver_row_fates
WHERE reason IS NOT NULL
