SELECT category, column_name, code AS missing_value, count(*) AS facts,
    min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM fact_references
ANTI JOIN (
    SELECT dimension, code FROM dim_codes WHERE dimension != 'machine'
    UNION ALL SELECT 'machine', machine_id::VARCHAR FROM current_machines
) USING (dimension, code)
GROUP BY ALL
