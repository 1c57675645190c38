WITH listed AS (
    SELECT feed_id, category, bronze_name AS file_name, count(*) AS entries,
        min(manifest_name) AS first_manifest
    FROM manifest_entries
    SEMI JOIN log_schemas USING (category)
    WHERE bronze_name IS NOT NULL
    GROUP BY ALL
),
landed AS (
    SELECT feed_id, category, source_file AS file_name, count(*) AS lines
    FROM landed_lines
    GROUP BY ALL
)
SELECT feed_id, category, file_name,
    CASE
        WHEN landed.lines IS NULL THEN 'gone'
        WHEN listed.entries > 1 THEN 'listed_again'
        WHEN listed.entries IS NULL AND file_time >= TIMESTAMP '2023-01-01' THEN 'unlisted'
    END AS finding,
    coalesce(listed.entries, 0) AS entries, coalesce(landed.lines, 0) AS lines, first_manifest
FROM listed
FULL JOIN landed USING (feed_id, category, file_name)
LEFT JOIN file_times ON name = file_name
WHERE finding IS NOT NULL
