WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*[{]')
            THEN line_text END AS doc,
        CASE dataset
            WHEN 'trips' THEN ['$.pickup_epoch', '$.dropoff_epoch']
            WHEN 'booking-requests' THEN ['$.booking_id']
            WHEN 'driver-ping' THEN ['$.driver_id', '$.driver_available']
            WHEN 'weather' THEN ['$.start_epoch', '$.condition']
        END AS key_fields
    FROM replay_lines
), keyed AS (
    SELECT *, [
        CASE
            WHEN json_type(doc, field) = 'NULL' THEN 'None'
            WHEN json_type(doc, field) = 'BOOLEAN'
                THEN if(json_extract_string(doc, field) = 'true', 'True', 'False')
            WHEN json_type(doc, field) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(doc, field)
        END FOR field IN key_fields] AS parts
    FROM parsed
)
SELECT line_id, dataset,
    CASE WHEN doc IS NULL THEN 'bad_json'
        WHEN list_count(parts) = len(parts) THEN 'sent' ELSE 'bad_key' END AS status,
    CASE WHEN status = 'sent' THEN array_to_string(parts, ',') END AS message_key,
    regexp_replace(line_text, '[ \t\r\n]+$', '') AS message_value,
    (row_number() OVER (PARTITION BY dataset ORDER BY line_id) - 1) // 20 * 2 AS send_second
FROM keyed
