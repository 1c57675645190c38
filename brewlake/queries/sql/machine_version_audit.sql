WITH spans AS (
    SELECT machine_id, machine_key, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM dim_machine
),
overlapping AS (
    SELECT machine_id, count(*) AS pairs
    FROM spans a
    JOIN spans b USING (machine_id)
    WHERE a.machine_key < b.machine_key
        AND greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to)
    GROUP BY ALL
)
SELECT machine_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    coalesce(max(pairs), 0) AS overlapping_pairs,
    max(machine_key) FILTER (is_current) AS current_key
FROM dim_machine
LEFT JOIN overlapping USING (machine_id)
GROUP BY ALL
HAVING current_rows != 1 OR overlapping_pairs > 0
