-- Alert rows in the shape of their facts. Rows of one machine with an equal event are one fact.
SELECT origin, category, feed_id, source_file, source_row_number, file_timestamp, machine_id,
    event_time AS moment, event_time, number AS event_code,
    struct_pack(
        source_timestamp := event_time,
        alert_code := texts[1],
        typography := coalesce(texts[2], texts[3]),
        type_number := if(type_number != 0, type_number, message_code)
    ) AS fact,
    fact::VARCHAR AS event
FROM (
    SELECT *, [
        if(lower(text) IN ('nan', 'none', 'null', '<na>'), NULL, text)
        FOR text IN [number, typography, message_prefix]
    ] AS texts
    FROM message_rows
)
