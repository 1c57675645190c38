-- The cells of the history tables and of the usable share files, read in every way.
WITH cells AS (
    SELECT 'history' AS origin, * FROM landed_cells
    UNION ALL
    SELECT 'share', category, feed_id, file_name, line_no, unnest(names), unnest(cells)
    FROM share_files_read
    JOIN opened_share_files USING (feed_id, file_name, category)
    WHERE list_has_all(header, required)
),
trimmed AS (
    SELECT category, cell, regexp_replace(
        cell,
        CASE category
            WHEN 'Cleaning_History'
            THEN '^[\pZ\t-\r\x85]*"*[\pZ\t-\r\x85]*|[\pZ\t-\r\x85]*"*[\pZ\t-\r\x85]*$'
            ELSE '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$'
        END, '', 'g') AS bare
    FROM (SELECT DISTINCT category, cell FROM cells)
),
spellings AS (
    SELECT category, cell,
        CASE WHEN bare NOT IN ('', 'nan', 'None', 'NULL', 'null') THEN bare END AS text,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) + 0 END AS number,
        CASE WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            AND bare NOT LIKE '0000%' THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S') END AS iso,
        regexp_full_match(bare, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
            AND bare NOT LIKE '%/0000 %' AS has_slashes,
        CASE WHEN has_slashes THEN try_strptime(bare, '%d/%m/%Y %H:%M:%S') END AS day_first,
        CASE WHEN has_slashes THEN try_strptime(bare, '%m/%d/%Y %H:%M:%S') END AS month_first
    FROM trimmed
)
SELECT *,
    try_cast(trunc(number) AS INTEGER) AS whole,
    try_cast(trunc(number) AS BIGINT) AS id,
    coalesce(iso, day_first, month_first) AS moment
FROM cells
LEFT JOIN spellings USING (category, cell)
