-- Cleaning rows with the repair that would make their duration plausible, if there is one.
SELECT *,
    epoch(timestamp_end) - epoch(timestamp_start) AS seconds,
    try_strptime(strftime(timestamp_start, '%Y-%d-%m %X'), '%Y-%m-%d %X') AS other_start,
    try_strptime(strftime(timestamp_end, '%Y-%d-%m %X'), '%Y-%m-%d %X') AS other_end,
    CASE
        WHEN epoch(other_end) - epoch(timestamp_start) BETWEEN 0 AND 14400 THEN 'end'
        WHEN epoch(timestamp_end) - epoch(other_start) BETWEEN 0 AND 14400 THEN 'start'
        ELSE 'none'
    END AS repair
FROM cleaning_rows
