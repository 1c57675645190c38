-- unstated: code_key
WITH derived AS (
    SELECT alert_code AS code, alert_code AS own_message,
        coalesce(typography, if(alert_code LIKE '%-%', split_part(alert_code, '-', 1), NULL))
            AS own_typography,
        coalesce(type_number, try_cast(regexp_extract(alert_code, '^[^-]*-(\d+)$', 1) AS INTEGER))
            AS own_number,
        CASE own_typography WHEN 'E' THEN 'High' WHEN 'W' THEN 'Medium' WHEN 'S' THEN 'Low'
            ELSE 'Unknown' END AS own_severity
    FROM gold_alerts_load
    WHERE alert_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY alert_code ORDER BY source_file, feed_id, source_row_number
    )
)
SELECT code AS alert_code, coalesce(label, own_message) AS info_message,
    coalesce(typography, own_typography) AS typography,
    coalesce(type_number, own_number) AS type_number, coalesce(severity, own_severity) AS severity,
    detail AS module, is_visible, is_recurring, is_logged,
    coalesce(outcome = 'inserted', true) AS is_new
FROM (SELECT * FROM gold_bootstrap WHERE dimension = 'alert')
FULL JOIN derived USING (code)
