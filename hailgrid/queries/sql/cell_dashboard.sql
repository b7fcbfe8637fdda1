WITH events AS (
    SELECT record_ts, dropoff_geohash AS geohash, trip_distance, hours
    FROM live_trips WHERE is_valid
    UNION ALL BY NAME
    SELECT record_ts, geohash, booking_id, driver_id FROM live_pairs
)
SELECT record_ts // 60000 * 60000 AS minute_ts, geohash, count(hours) AS trips,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration,
    count(DISTINCT booking_id) AS num_requests, count(DISTINCT driver_id) AS num_drivers, condition
FROM events LEFT JOIN hourly_weather ON hour = record_ts // 3600000
WHERE geohash IS NOT NULL
GROUP BY ALL
