-- unstated: code_key
WITH both_sides AS (
    SELECT 1 AS side, * EXCLUDE (code_key) FROM dim_codes
    UNION ALL BY NAME
    SELECT 2 AS side, * FROM code_catalog
),
merged AS (
    SELECT dimension, code, arg_min(COLUMNS(* EXCLUDE (side, dimension, code)), side)
    FROM both_sides
    GROUP BY dimension, code
),
unchanged AS (
    SELECT * FROM merged INTERSECT SELECT * EXCLUDE (code_key) FROM dim_codes
)
SELECT merged.*,
    CASE WHEN code_key IS NULL THEN 'inserted' WHEN unchanged.code IS NULL THEN 'filled'
        ELSE 'kept' END AS outcome
FROM merged
LEFT JOIN dim_codes USING (dimension, code)
LEFT JOIN unchanged USING (dimension, code)
