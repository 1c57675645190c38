SELECT machine_id,
    rank() OVER (PARTITION BY machine_id ORDER BY count(*) DESC, alert_code)::INTEGER AS place,
    alert_code, severity, count(*) AS alerts, count(DISTINCT date_key) AS alert_days,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY machine_id) AS share_pct,
    max(source_timestamp) AS last_seen
FROM gold_alerts_load
JOIN dim_alert_upsert USING (alert_code)
GROUP BY machine_id, alert_code, severity
QUALIFY place <= 5
