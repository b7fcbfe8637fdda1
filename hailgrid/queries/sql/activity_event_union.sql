SELECT 'booking' AS event_type, record_id, booking_id AS actor_id,
    booking_time_epoch AS event_epoch,
    booking_latitude AS latitude, booking_longitude AS longitude, geohash
FROM live_bookings
UNION ALL
SELECT 'ping', record_id, driver_id, driver_last_ping, driver_latitude, driver_longitude, geohash
FROM live_pings
UNION ALL
SELECT 'pickup', record_id, NULL, pickup_epoch, pickup_latitude, pickup_longitude, pickup_geohash
FROM live_trips
UNION ALL
SELECT 'dropoff', record_id, NULL, dropoff_epoch, dropoff_latitude, dropoff_longitude,
    dropoff_geohash
FROM live_trips
