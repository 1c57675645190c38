SELECT feed_id, category, run::BIGINT AS runs,
    length(replace(left(pattern, reached), '.', '')) AS hits,
    watermark_time,
    length(replace(pattern[reached + 1:], '.', '')) AS stranded
FROM ingestion_runs
QUALIFY run = max(run) OVER (PARTITION BY feed_id, category)
