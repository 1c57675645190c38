-- The distinct rinse lines of each file.
SELECT origin, category, feed_id, source_file,
    row_number() OVER (PARTITION BY origin, feed_id, source_file ORDER BY line_no)::INTEGER
        AS source_row_number,
    * EXCLUDE (origin, category, feed_id, source_file, line_no, file_timestamp),
    CASE
        WHEN flow_rate_left > 0 AND flow_rate_right > 0 THEN 'both'
        WHEN flow_rate_left > 0 THEN 'left'
        WHEN flow_rate_right > 0 THEN 'right'
        ELSE 'none'
    END AS side_active,
    file_timestamp
FROM (
    SELECT origin, category, feed_id, source_file, file_timestamp, min(line_no) AS line_no,
        c['machine_id'].id AS machine_id,
        c['timestamp'].moment AS event_time,
        c['rinse_type'].whole AS rinse_type,
        nullif(c['flow_rate_left'].number, 65535) AS flow_rate_left,
        nullif(c['flow_rate_right'].number, 65535) AS flow_rate_right,
        c['status_left'].whole AS status_left,
        c['status_right'].whole AS status_right,
        c['pump_pressure'].number AS pump_pressure,
        nullif(c['nozzle_flow_rate_left'].number, 65535) AS nozzle_flow_rate_left,
        nullif(c['nozzle_flow_rate_right'].number, 65535) AS nozzle_flow_rate_right,
        c['nozzle_status_left'].whole AS nozzle_status_left,
        c['nozzle_status_right'].whole AS nozzle_status_right
    FROM typed_lines
    WHERE category = 'Rinse_History'
    GROUP BY ALL
)
