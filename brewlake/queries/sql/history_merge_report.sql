WITH stored AS (
    SELECT 'product' AS history, merge_run AS added_by FROM product_history_merge
    UNION ALL SELECT 'cleaning', merge_run FROM cleaning_history_merge
)
SELECT history, merge_run, count(*) FILTER (added_by <= merge_run) AS source_keys,
    count(*) FILTER (added_by < merge_run) AS known_keys,
    count(*) FILTER (added_by = merge_run) AS new_keys,
    0::BIGINT AS parts_skipped, []::VARCHAR[] AS skipped_parts
FROM (VALUES ('product', 1), ('product', 2), ('cleaning', 1), ('cleaning', 2))
    AS runs(history, merge_run)
LEFT JOIN stored USING (history)
GROUP BY ALL
