-- unstated: code_key
SELECT dimension, code,
    coalesce(label, CASE
        WHEN used AND dimension = 'hopper' THEN 'Hopper ' || code
        WHEN used AND dimension != 'product' THEN 'Code ' || code
    END) AS label,
    coalesce(detail, CASE WHEN used AND dimension = 'hopper' THEN 'Unknown' END) AS detail,
    coalesce(flag, if(used AND dimension IN ('stop', 'flow', 'tabs', 'detergent'), false, NULL))
        AS flag,
    coalesce(used, false) AS is_used,
    coalesce(outcome = 'inserted', true) AS is_new
FROM gold_bootstrap
FULL JOIN (SELECT DISTINCT dimension, code, true AS used FROM fact_references)
    USING (dimension, code)
WHERE dimension IN ('product', 'hopper', 'stop', 'rinse', 'flow', 'tabs', 'detergent', 'powder')
