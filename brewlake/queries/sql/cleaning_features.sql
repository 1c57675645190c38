WITH gaps AS (
    SELECT machine_id, timestamp_start,
        lead(epoch(timestamp_start)) OVER (PARTITION BY machine_id ORDER BY timestamp_start)
            - epoch(timestamp_start) AS seconds
    FROM cleaning_history_merge
)
SELECT machine_id, timestamp_start, seconds / 3600 AS hours_until_next,
    hour(timestamp_start)::INTEGER AS hour_of_day,
    isodow(timestamp_start)::INTEGER - 1 AS day_of_week,
    month(timestamp_start)::INTEGER AS month,
    (day_of_week >= 5)::INTEGER AS is_weekend,
    avg(seconds / 3600) OVER (machine ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_3,
    avg(seconds / 3600) OVER (machine ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_avg_5,
    row_number() OVER machine - 1 AS cleaning_count,
    CASE WHEN year(timestamp_start) IN (2020, 2021) THEN 'train'
        WHEN year(timestamp_start) = 2022 THEN 'test' END AS split
FROM gaps
WHERE seconds BETWEEN 360 AND 1440 * 3600
WINDOW machine AS (PARTITION BY machine_id ORDER BY timestamp_start)
