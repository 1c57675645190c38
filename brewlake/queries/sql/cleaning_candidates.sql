-- Cleaning rows in the shape of their facts. Rows of one machine with an equal event are one fact.
WITH repaired AS (
    SELECT *,
        if(seconds < 0 AND repair = 'start', other_start, timestamp_start)
            AS source_timestamp_start,
        if(seconds < 0 AND repair = 'end', other_end, timestamp_end) AS source_timestamp_end,
        epoch(source_timestamp_end) - epoch(source_timestamp_start) AS duration,
        [*COLUMNS('^milk_.*_[12]$')] AS milk
    FROM cycle_repairs
)
SELECT origin, category, feed_id, source_file, source_row_number, file_timestamp, machine_id,
    coalesce(source_timestamp_end, source_timestamp_start) AS moment,
    timestamp_end AS event_time, NULL::VARCHAR AS event_code,
    struct_pack(
        source_timestamp_start, source_timestamp_end,
        duration_sec := CASE WHEN duration BETWEEN 0 AND 14400 THEN duration::INTEGER END,
        machine_type := if(tabs_status_right = 4 OR detergent_status_right = 4, 'Simple', 'Double'),
        milk_machine_type := if(list_max(milk) > 0, 'MilkMachine', 'WithoutMilkMachine'),
        powder_clean_status, tabs_status_left, tabs_status_right, detergent_status_left,
        detergent_status_right, milk_pump_error_left, milk_pump_error_right, milk_seq_cycle_left_1,
        milk_seq_cycle_left_2, milk_seq_cycle_right_1, milk_seq_cycle_right_2, milk_temp_left_1,
        milk_temp_left_2, milk_temp_right_1, milk_temp_right_2, milk_rpm_left_1, milk_rpm_left_2,
        milk_rpm_right_1, milk_rpm_right_2
    ) AS fact,
    (
        source_timestamp_start, source_timestamp_end, powder_clean_status, tabs_status_left,
        tabs_status_right, detergent_status_left, detergent_status_right,
        [round(measure, 8) + 0 FOR measure IN milk || [milk_pump_error_left, milk_pump_error_right]]
    )::VARCHAR AS event
FROM repaired
