-- Every silver row with the reason why it gives no fact, and with the row that was kept instead.
SELECT category, feed_id, source_file, source_row_number, machine_id,
    CASE WHEN machine_id IS NOT NULL AND moment IS NOT NULL THEN
        min(struct_pack(source_file, feed_id, source_row_number))
        OVER (PARTITION BY category, machine_id, event)
    END AS kept,
    CASE
        WHEN machine_id IS NULL THEN 'no_machine'
        WHEN moment IS NULL THEN 'no_time'
        WHEN kept['source_file'] != source_file OR kept['feed_id'] != feed_id
            THEN 'duplicate_across_files'
        WHEN kept['source_row_number'] != source_row_number THEN 'duplicate_in_file'
    END AS reason
FROM all_candidates
WHERE origin = 'history'
