-- unstated: p05, p50, p95
SELECT prod_type, measure, len(sorted) AS readings, sorted[1] AS min_value, sorted[-1] AS max_value
FROM extraction_readings
