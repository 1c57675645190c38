-- Each machine's latest cleaning, with the gaps that lead up to it.
WITH gaps AS (
    SELECT machine_id, timestamp_start, (
        epoch(timestamp_start)
        - lag(epoch(timestamp_start)) OVER (PARTITION BY machine_id ORDER BY timestamp_start)
    ) / 3600 AS gap
    FROM cleaning_history_merge
)
SELECT machine_id, timestamp_start AS last_cleaning_date, gap AS last_gap_hours,
    avg(gap) OVER (machine ROWS 2 PRECEDING) AS rolling_avg_3,
    avg(gap) OVER (machine ROWS 4 PRECEDING) AS rolling_avg_5,
    row_number() OVER machine - 1 AS cleaning_count
FROM gaps
WINDOW machine AS (PARTITION BY machine_id ORDER BY timestamp_start)
QUALIFY lead(timestamp_start) OVER machine IS NULL
