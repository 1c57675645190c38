-- Every entry of every manifest, with its position.
SELECT feed_id, manifest_name, is_done, entry_no::INTEGER AS entry_no, entry.*
FROM (
    SELECT *, unnest(files) AS entry, generate_subscripts(files, 1) AS entry_no
    FROM ingest_manifests
)
