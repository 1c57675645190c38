WITH loaded AS (
    SELECT * FROM all_candidates WHERE origin = 'history'
    UNION ALL
    SELECT c.*
    FROM all_candidates c
    JOIN bronze_ingest b ON b.feed_id = c.feed_id AND source_name = c.source_file
    ANTI JOIN landed_lines l
        ON l.category = b.category AND l.feed_id = b.feed_id AND l.source_file = bronze_name
    WHERE origin = 'share'
)
SELECT category, machine_id, if(is_current, machine_name, 'Machine ' || machine_id) AS machine_name,
    0::BIGINT AS rows_at_start,
    count(DISTINCT event) FILTER (origin = 'history') AS rows_after_backfill,
    count(DISTINCT event) AS rows_after_run, max(moment)::DATE AS last_date
FROM loaded
LEFT JOIN current_machines USING (machine_id)
WHERE machine_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
