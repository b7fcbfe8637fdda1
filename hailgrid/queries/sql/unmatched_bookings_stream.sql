SELECT b.record_id, b.booking_id, b.geohash, b.record_ts AS booking_ts
FROM live_bookings b
WHERE b.record_id NOT IN (
    SELECT m.record_id
    FROM live_bookings m
    JOIN live_pings p ON m.geohash = p.geohash AND m.record_us - p.record_us BETWEEN 0 AND 5000000
)
