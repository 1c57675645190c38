SELECT category, column_name, count(line_no) AS cells,
    count(line_no) FILTER (text IS NULL) AS missing,
    count(c.iso) AS iso,
    count(c.day_first) AS day_first,
    count(c.month_first) FILTER (c.day_first IS NULL) AS month_first,
    count(text) FILTER (moment IS NULL) AS unreadable,
    count(line_no) FILTER (c.day_first != c.month_first) AS ambiguous,
    coalesce(
        list(text ORDER BY source_file, feed_id, line_no)
            FILTER (text IS NOT NULL AND moment IS NULL),
        []
    )[:5] AS examples
FROM (SELECT category, unnest(names) AS column_name, 'history' AS origin FROM log_schemas)
LEFT JOIN typed_cells c USING (category, column_name, origin)
WHERE column_name LIKE 'timestamp%'
GROUP BY ALL
