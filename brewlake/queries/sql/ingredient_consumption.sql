WITH drinks AS (
    SELECT coalesce(location, 'Unknown') AS place, strftime(full_date, '%Y-%m') AS period,
        coalesce(product_category, 'Unknown') AS kind, machine_id, COLUMNS('_amount$')
    FROM view_production_enriched
)
SELECT (3 - grouping(place) - grouping(period) - grouping(kind))::INTEGER AS depth,
    coalesce(place, 'ALL') AS location, coalesce(period, 'ALL') AS month,
    coalesce(kind, 'ALL') AS product_category, count(*) AS products,
    count(DISTINCT machine_id) AS machines,
    coalesce(sum(coffee_amount), 0)::DECIMAL(20, 2) AS coffee_total,
    coalesce(sum(water_amount), 0)::DECIMAL(20, 2) AS water_total,
    coalesce(sum(milk_amount), 0)::DECIMAL(20, 2) AS milk_total
FROM drinks
GROUP BY ROLLUP (place, period, kind)
