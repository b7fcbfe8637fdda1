SELECT b.record_ts, b.geohash AS record_key, json_object(
    'BOOKING_GEOHASH', b.geohash, 'BOOKING_ID', b.booking_id, 'DRIVER_ID', p.driver_id
)::VARCHAR AS payload
FROM live_bookings b
JOIN live_pings p ON b.geohash = p.geohash AND b.record_us - p.record_us BETWEEN 0 AND 5000000
