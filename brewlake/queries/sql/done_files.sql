-- The files that a done manifest lists.
SELECT DISTINCT feed_id, category, bronze_name, true AS is_cleaned
FROM manifest_entries
WHERE is_done
