-- Every slot from a channel's start to the cutoff as one character: x for a file, . for none.
WITH slots AS (
    SELECT feed_id, category, unnest(generate_series(
        start_time + INTERVAL 5 MINUTE, TIMESTAMP '2023-03-12 11:59:00', INTERVAL 5 MINUTE
    )) AS file_time
    FROM ingest_start_points
),
patterns AS (
    SELECT feed_id, category,
        string_agg(if(file_name IS NULL, '.', 'x'), '' ORDER BY file_time) AS pattern
    FROM slots
    LEFT JOIN regular_share_files USING (feed_id, category, file_time)
    GROUP BY ALL
)
SELECT feed_id, category, start_time, coalesce(pattern, '') AS pattern
FROM ingest_start_points
LEFT JOIN patterns USING (feed_id, category)
