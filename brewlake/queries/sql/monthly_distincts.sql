-- The exact numbers that approx_monthly_distincts estimates.
SELECT date_trunc('month', moment)::DATE AS month_start, count(*) AS lines,
    count(DISTINCT machine) AS machines, count(DISTINCT (machine, product)) AS pairs,
    count(DISTINCT (machine, moment, product)) AS drinks
FROM (
    SELECT c['machine_id'].id AS machine, c['timestamp'].moment AS moment,
        c['prod_type'].whole AS product
    FROM typed_lines
    WHERE origin = 'history' AND category = 'Product_History'
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
