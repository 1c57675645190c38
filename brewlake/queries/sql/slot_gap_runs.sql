SELECT feed_id, category,
    file_time + INTERVAL 5 MINUTE AS first_missing,
    lead(file_time) OVER (PARTITION BY feed_id, category ORDER BY file_time) - INTERVAL 5 MINUTE
        AS last_missing,
    date_diff('minute', file_time, last_missing) // 5 AS missing_slots,
    CASE WHEN missing_slots >= 96 THEN 'blocks' WHEN missing_slots >= 24 THEN 'interrupts'
        ELSE 'none' END AS effect
FROM regular_share_files
WHERE minute(file_time) % 5 = 0 AND second(file_time) = 0
QUALIFY missing_slots > 0
