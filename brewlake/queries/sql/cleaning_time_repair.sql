SELECT feed_id, source_file, source_row_number, machine_id, timestamp_start, timestamp_end, repair,
    if(repair = 'start', other_start, timestamp_start) AS repaired_start,
    if(repair = 'end', other_end, timestamp_end) AS repaired_end,
    if(repair = 'none', NULL, date_diff('second', repaired_start, repaired_end))::INTEGER
        AS duration_sec,
    repair != 'none' AND seconds > 14400 AS missed_by_load
FROM cycle_repairs
WHERE origin = 'history' AND seconds NOT BETWEEN 0 AND 14400
