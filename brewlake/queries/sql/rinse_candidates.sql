-- Rinse rows in the shape of their facts. Rows of one machine with an equal event are one fact.
SELECT origin, category, feed_id, source_file, source_row_number, file_timestamp, machine_id,
    event_time AS moment, event_time, rinse_type::VARCHAR AS event_code,
    struct_pack(
        source_timestamp := event_time, rinse_type, status_left, status_right, nozzle_status_left,
        nozzle_status_right, flow_rate_left, flow_rate_right, pump_pressure_bar,
        nozzle_flow_rate_left, nozzle_flow_rate_right,
        side_active := if(flow_rate_left IS NULL AND flow_rate_right IS NULL, NULL, side_active)
    ) AS fact,
    (event_time, rinse_type, status_left, status_right, nozzle_status_left, nozzle_status_right, [
        round(measure, 8) + 0 FOR measure IN [
            flow_rate_left, flow_rate_right, pump_pressure_bar, nozzle_flow_rate_left,
            nozzle_flow_rate_right
        ]
    ])::VARCHAR AS event
FROM (SELECT *, if(pump_pressure = 65535, 0, pump_pressure) AS pump_pressure_bar FROM rinse_rows)
