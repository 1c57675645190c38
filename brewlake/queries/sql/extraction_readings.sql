-- The sorted values whose quantiles approx_extraction_quantiles estimates.
SELECT prod_type, measure, list(reading ORDER BY reading) AS sorted
FROM gold_production_load
    UNPIVOT (reading FOR measure IN (grind_time_sec, extraction_time_sec, water_temp_c))
WHERE is_coffee_extraction = 1 AND prod_type IS NOT NULL
GROUP BY ALL
