WITH counters AS (
    SELECT feed_id, category,
        count(*) FILTER (status != 'unchanged') AS copied,
        count(*) FILTER (status = 'unchanged') AS skipped,
        count(*) FILTER (status = 'changed') AS renamed
    FROM ingest_start_points
    LEFT JOIN first_run_hits USING (feed_id, category)
    GROUP BY ALL
),
first_run AS (
    SELECT *, if(run = 0, 96, 24) AS patience, length(pattern[:5000][:reached + patience]) AS probed
    FROM ingestion_runs
    WHERE run <= 1
    QUALIFY run = max(run) OVER (PARTITION BY feed_id, category)
)
SELECT feed_id, category, probed, copied, skipped, renamed,
    CASE
        WHEN probed - reached = patience THEN if(run = 0, 'no_hit', 'gap')
        WHEN probed = length(pattern) THEN 'cutoff'
        ELSE 'cap'
    END AS stop_reason,
    watermark_time, coalesce(copied_count, 0) + copied AS copied_count
FROM first_run
JOIN counters USING (feed_id, category)
LEFT JOIN ingest_state USING (feed_id, category)
