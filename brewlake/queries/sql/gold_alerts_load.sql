-- unstated: source_row_hash
SELECT feed_id, source_file, source_row_number, machine_id,
    strftime(moment, '%Y%m%d')::INTEGER AS date_key, strftime(moment, '%H%M')::INTEGER AS time_key,
    fact.*
FROM alert_candidates
WHERE origin = 'history' AND machine_id IS NOT NULL AND moment IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY machine_id, event ORDER BY source_file, feed_id, source_row_number
)
