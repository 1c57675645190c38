WITH timed AS (
    SELECT 'Product_History' AS category, feed_id, machine_id, event_time, file_timestamp
    FROM silver_product_clean
    UNION ALL
    SELECT 'Cleaning_History', feed_id, machine_id, coalesce(timestamp_end, timestamp_start),
        file_timestamp
    FROM silver_cleaning_clean
    UNION ALL
    SELECT 'Rinse_History', feed_id, machine_id, event_time, file_timestamp FROM silver_rinse_clean
    UNION ALL
    SELECT 'Info_Message_History', feed_id, machine_id, event_time, file_timestamp
    FROM silver_message_clean
),
judged AS (
    SELECT *, date_diff('second', event_time, file_timestamp) AS delay,
        try_strptime(strftime(event_time, '%Y-%d-%m %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS other_time,
        CASE
            WHEN delay BETWEEN 0 AND 86400 THEN 'on_time'
            WHEN date_diff('second', other_time, file_timestamp) BETWEEN 0 AND 86400 THEN 'exchanged'
            WHEN delay < 0 THEN 'ahead'
            ELSE 'late'
        END AS timing
    FROM timed
    WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT category, feed_id, machine_id, count(*) AS timed_rows,
    count(*) FILTER (timing = 'on_time') AS on_time,
    count(*) FILTER (timing = 'exchanged') AS exchanged,
    count(*) FILTER (timing = 'ahead') AS ahead, count(*) FILTER (timing = 'late') AS late,
    min(delay) AS min_delay_sec, max(delay) AS max_delay_sec
FROM judged
GROUP BY ALL
