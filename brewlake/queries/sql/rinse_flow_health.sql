WITH sides AS (
    SELECT machine_id, date_trunc('month', source_timestamp)::DATE AS month_start,
        unnest(['left', 'right']) AS side, unnest([flow_rate_left, flow_rate_right]) AS flow,
        unnest([status_left, status_right]) AS status
    FROM gold_rinse_load
)
SELECT machine_id, side, month_start, count(*) AS readings,
    count(*) FILTER (flag IS NOT TRUE) AS not_ok, avg(flow) AS mean_flow, min(flow) AS min_flow,
    lag(avg(flow)) OVER (PARTITION BY machine_id, side ORDER BY month_start) AS previous_mean_flow
FROM sides
LEFT JOIN gold_bootstrap ON dimension = 'flow' AND code = status::VARCHAR
WHERE flow IS NOT NULL
GROUP BY machine_id, side, month_start
