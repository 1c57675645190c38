WITH intervals AS (
    SELECT machine_id, source_timestamp_start AS cleaned_at,
        lead(source_timestamp_start) OVER (PARTITION BY machine_id ORDER BY source_timestamp_start)
            AS next_cleaned_at
    FROM gold_cleaning_load
    WHERE source_timestamp_start IS NOT NULL
    GROUP BY machine_id, source_timestamp_start
)
SELECT i.*, count(source_timestamp) AS products, count(*) FILTER (is_milk_event = 1) AS milk_events
FROM intervals i
LEFT JOIN gold_production_load d ON d.machine_id = i.machine_id
    AND source_timestamp >= cleaned_at AND source_timestamp < coalesce(next_cleaned_at, 'infinity')
GROUP BY ALL
