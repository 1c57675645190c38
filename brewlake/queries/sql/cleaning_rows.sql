-- The distinct cleaning lines of each file.
SELECT origin, category, feed_id, source_file,
    row_number() OVER (PARTITION BY origin, feed_id, source_file ORDER BY line_no)::INTEGER
        AS source_row_number,
    * EXCLUDE (origin, category, feed_id, source_file, line_no, file_timestamp),
    file_timestamp
FROM (
    SELECT origin, category, feed_id, source_file, file_timestamp, min(line_no) AS line_no,
        c['machine_id'].id AS machine_id,
        c['timestamp_start'].moment AS timestamp_start,
        c['timestamp_end'].moment AS timestamp_end,
        c['powder_clean_status'].whole AS powder_clean_status,
        c['tabs_status_left'].whole AS tabs_status_left,
        c['tabs_status_right'].whole AS tabs_status_right,
        c['detergent_status_left'].whole AS detergent_status_left,
        c['detergent_status_right'].whole AS detergent_status_right,
        c['milk_pump_error_left'].number AS milk_pump_error_left,
        c['milk_pump_error_right'].number AS milk_pump_error_right,
        c['milk_seq_cycle_left_1'].number AS milk_seq_cycle_left_1,
        c['milk_seq_cycle_left_2'].number AS milk_seq_cycle_left_2,
        c['milk_seq_cycle_right_1'].number AS milk_seq_cycle_right_1,
        c['milk_seq_cycle_right_2'].number AS milk_seq_cycle_right_2,
        c['milk_temp_left_1'].number AS milk_temp_left_1,
        c['milk_temp_left_2'].number AS milk_temp_left_2,
        c['milk_temp_right_1'].number AS milk_temp_right_1,
        c['milk_temp_right_2'].number AS milk_temp_right_2,
        c['milk_rpm_left_1'].number AS milk_rpm_left_1,
        c['milk_rpm_left_2'].number AS milk_rpm_left_2,
        c['milk_rpm_right_1'].number AS milk_rpm_right_1,
        c['milk_rpm_right_2'].number AS milk_rpm_right_2
    FROM typed_lines
    WHERE category = 'Cleaning_History'
    GROUP BY ALL
)
