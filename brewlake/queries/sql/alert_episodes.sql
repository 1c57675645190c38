WITH paused AS (
    SELECT *, source_timestamp - lag(source_timestamp)
        OVER (PARTITION BY machine_id ORDER BY source_timestamp) AS pause
    FROM gold_alerts_load
),
numbered AS (
    SELECT *, count(*) FILTER (epoch(pause) > 300)
        OVER (PARTITION BY machine_id ORDER BY source_timestamp) AS episode
    FROM paused
)
SELECT machine_id, min(source_timestamp) AS episode_start, max(source_timestamp) AS episode_end,
    count(*) AS alerts, count(DISTINCT alert_code) AS codes,
    count(*) FILTER (typography = 'E') AS error_alerts
FROM numbered
GROUP BY machine_id, episode
