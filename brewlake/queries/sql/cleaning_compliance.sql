WITH fine AS (
    SELECT dimension || ' ' || code FROM gold_bootstrap WHERE flag
),
rated AS (
    SELECT *,
        'tabs ' || tabs_status_left IN (FROM fine)
            AND (machine_type = 'Simple' OR 'tabs ' || tabs_status_right IN (FROM fine)) AS tabs,
        'detergent ' || detergent_status_left IN (FROM fine)
            AND (machine_type = 'Simple' OR 'detergent ' || detergent_status_right IN (FROM fine))
            AS detergent
    FROM gold_cleaning_load
)
SELECT machine_id, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month_start,
    count(*) AS cleanings, count(*) FILTER (tabs) AS tabs_ok,
    count(*) FILTER (detergent) AS detergent_ok, count(*) FILTER (tabs AND detergent) AS compliant,
    count(*) FILTER (milk_pump_error_left > 0 OR milk_pump_error_right > 0) AS pump_errors,
    avg(duration_sec) AS mean_duration_sec
FROM rated
GROUP BY ALL
