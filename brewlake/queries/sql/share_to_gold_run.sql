SELECT c.category, machine_id, strftime(moment, '%Y%m%d')::INTEGER AS date_key,
    if(is_current, machine_name, 'Machine ' || machine_id) AS machine_name,
    count(DISTINCT event) AS facts
FROM all_candidates c
JOIN bronze_ingest b ON b.feed_id = c.feed_id AND source_name = source_file
LEFT JOIN current_machines USING (machine_id)
WHERE origin = 'share' AND machine_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
