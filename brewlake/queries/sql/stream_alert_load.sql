-- unstated: code_key
SELECT alert_code,
    alert_code NOT IN (SELECT code FROM dim_codes WHERE dimension = 'alert') AS is_new,
    count(*) AS alerts, count(DISTINCT machine_id) AS machines,
    min(source_timestamp) AS first_seen, max(source_timestamp) AS last_seen
FROM gold_alerts_load
WHERE alert_code IS NOT NULL
GROUP BY alert_code
