SELECT category, column_name, count(line_no) AS cells, count(line_no) - count(cell) AS absent,
    count(cell) - count(text) AS null_token, count(text) - count(number) AS unreadable,
    count(number) AS valid, min(number) AS min_value, max(number) AS max_value
FROM (SELECT category, unnest(names) AS column_name, 'history' AS origin FROM log_schemas)
LEFT JOIN typed_cells USING (category, column_name, origin)
WHERE NOT regexp_full_match(
    column_name, 'timestamp.*|number|typography|milk_(clean_temp|clean_rpm|seq_cycle)_(left|right)'
)
GROUP BY ALL
