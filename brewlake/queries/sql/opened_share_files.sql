-- The share files that have a category, split into a header and lines of cells.
WITH split AS (
    SELECT feed_id, file_name, log_schemas.*, [
        [
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ]
        FOR line IN string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF line != ''
    ] AS all_lines
    FROM share_files
    JOIN log_schemas ON category = regexp_extract(file_name, '-(\w+?)(__[0-9a-f]{8})?\.dat$', 1)
)
SELECT feed_id, file_name, category, names, required,
    [
        regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR name IN all_lines[1]
    ] AS header,
    all_lines[2:] AS lines,
    coalesce(list_max([len(line) FOR line IN all_lines]) = len(all_lines[1]), false) AS is_readable
FROM split
