WITH written AS (
    SELECT feed_id, category, source_file AS bronze_name, count(*) AS kept
    FROM all_candidates
    WHERE origin = 'history'
    GROUP BY ALL
),
rated AS (
    SELECT feed_id, manifest_name, kept,
        CASE
            WHEN action != 'clean' THEN action
            WHEN kept IS NULL THEN 'error'
            WHEN 1 < row_number() OVER (
                PARTITION BY feed_id, category, bronze_name ORDER BY manifest_name, entry_no
            ) THEN 'skip'
            ELSE 'clean'
        END AS fate
    FROM silver_dry_run
    LEFT JOIN written USING (feed_id, category, bronze_name)
)
SELECT feed_id, manifest_name, count(fate) AS total,
    count(*) FILTER (fate = 'clean') AS cleaned,
    count(*) FILTER (fate = 'skip') AS skipped,
    count(*) FILTER (fate = 'error') AS errors,
    count(*) FILTER (fate = 'unknown_category') AS unknown_category,
    coalesce(sum(kept) FILTER (fate = 'clean'), 0)::BIGINT AS rows_written,
    errors = 0 AS marked_done
FROM ingest_manifests
LEFT JOIN rated USING (feed_id, manifest_name)
WHERE NOT is_done
GROUP BY feed_id, manifest_name
