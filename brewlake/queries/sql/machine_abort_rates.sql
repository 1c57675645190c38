WITH monthly AS (
    SELECT machine_id, date_trunc('month', source_timestamp)::DATE AS month_start,
        count(*) AS products, count(*) FILTER (stopped != 0) AS unfinished,
        count(*) FILTER (flag) AS error_stops
    FROM gold_production_load
    LEFT JOIN gold_bootstrap ON dimension = 'stop' AND code = stopped::VARCHAR
    WHERE stopped IS NOT NULL
    GROUP BY ALL
)
SELECT *, error_stops / products AS error_rate,
    sum(error_stops) OVER fleet / sum(products) OVER fleet AS fleet_error_rate
FROM monthly
WINDOW fleet AS (PARTITION BY month_start)
