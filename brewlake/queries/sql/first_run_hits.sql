-- The files that the next ingestion run finds.
SELECT f.*, status
FROM ingestion_runs
JOIN regular_share_files f USING (feed_id, category)
JOIN share_reconcile USING (feed_id, file_name)
WHERE run = 1 AND f.file_time > start_time AND f.file_time <= watermark_time
    AND date_diff('second', start_time, f.file_time) % 300 = 0
