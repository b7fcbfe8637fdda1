WITH events AS (
    SELECT record_ts, geohash, booking_id FROM live_bookings WHERE placed AND booking_id IS NOT NULL
    UNION ALL BY NAME
    SELECT record_ts, geohash, driver_id FROM free_sightings
)
SELECT record_ts // 60000 * 60000 AS minute_ts, geohash,
    count(DISTINCT booking_id) AS num_requests, count(DISTINCT driver_id) AS free_drivers,
    num_requests - free_drivers AS shortage, num_requests / nullif(free_drivers, 0) AS ratio
FROM events
GROUP BY minute_ts, geohash
