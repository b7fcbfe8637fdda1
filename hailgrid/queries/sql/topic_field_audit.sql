WITH members AS (
    SELECT topic, record_id, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type
    FROM all_records, json_each(doc) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY topic, record_id, member.key)
    UNION ALL
    SELECT topic, record_id, NULL, 'malformed' FROM all_records WHERE doc IS NULL
), schemas(topic, fields) AS (VALUES
    ('booking_topic',
        ['booking_id', 'booking_time_epoch', 'booking_latitude', 'booking_longitude']),
    ('ping_topic', ['driver_id', 'driver_last_ping', 'driver_available', 'driver_latitude',
        'driver_longitude']),
    ('trip_topic', ['pickup_epoch', 'dropoff_epoch', 'pickup_latitude', 'pickup_longitude',
        'dropoff_latitude', 'dropoff_longitude', 'trip_distance', 'fare_amount', 'total_amount']),
    ('surge_topic', ['BOOKING_GEOHASH', 'BOOKING_ID', 'DRIVER_ID']),
    ('weather_topic', ['start_epoch', 'end_epoch', 'condition', 'dew_point', 'humidity',
        'temperature', 'wind_speed'])
)
SELECT topic, field_name, json_type, coalesce(list_contains(fields, field_name), false) AS declared,
    count(*) AS records, min(record_id) AS first_record_id
FROM members JOIN schemas USING (topic)
GROUP BY ALL
