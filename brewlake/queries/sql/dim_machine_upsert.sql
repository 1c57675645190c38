-- unstated: machine_key
SELECT machine_id, machine_name, location, model, install_date, is_active, false AS is_new
FROM current_machines
UNION
SELECT code::BIGINT, 'Machine ' || code, 'Not specified', NULL, NULL, true, true
FROM fact_references
WHERE dimension = 'machine' AND code NOT IN (SELECT machine_id::VARCHAR FROM current_machines)
