WITH facts AS (
    SELECT 'drink' AS kind, machine_id, date_key, is_coffee_extraction, is_milk_event
    FROM gold_production_load
    UNION ALL BY NAME SELECT 'rinse' AS kind, machine_id, date_key FROM gold_rinse_load
    UNION ALL BY NAME
    SELECT 'cleaning' AS kind, machine_id, date_key, duration_sec FROM gold_cleaning_load
    UNION ALL BY NAME SELECT 'alert' AS kind, machine_id, date_key, typography FROM gold_alerts_load
)
SELECT machine_id, date_key,
    count(*) FILTER (kind = 'drink') AS products,
    count(*) FILTER (is_coffee_extraction = 1) AS coffee_extractions,
    count(*) FILTER (is_milk_event = 1) AS milk_events,
    count(*) FILTER (kind = 'rinse') AS rinses,
    count(*) FILTER (kind = 'cleaning') AS cleanings,
    coalesce(sum(duration_sec), 0)::BIGINT AS cleaning_seconds,
    count(*) FILTER (kind = 'alert') AS alerts,
    count(*) FILTER (typography = 'E') AS error_alerts
FROM facts
GROUP BY ALL
