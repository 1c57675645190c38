WITH minutes AS (
    SELECT unnest(range(TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-02', INTERVAL 1 MINUTE)) AS t
),
drinks AS (
    SELECT time_key AS minute_key, count(*) AS facts FROM gold_production_load GROUP BY ALL
)
SELECT strftime(t, '%H%M')::INTEGER AS time_key, strftime(t, '%X') AS full_time,
    hour(t)::INTEGER AS hour, minute(t)::INTEGER AS minute, strftime(t, '%p') AS am_pm,
    strftime(time_bucket(INTERVAL 5 MINUTE, t), '%X') AS five_min_group,
    strftime(time_bucket(INTERVAL 30 MINUTE, t), '%X') AS thirty_min_group,
    strftime(time_bucket(INTERVAL 60 MINUTE, t), '%X') AS sixty_min_group,
    coalesce(facts, 0) AS production_facts
FROM minutes
LEFT JOIN drinks ON minute_key = strftime(t, '%H%M')::INTEGER
