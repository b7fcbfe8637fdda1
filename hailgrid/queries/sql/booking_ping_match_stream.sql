SELECT b.record_id AS booking_record_id, p.record_id AS ping_record_id, b.geohash,
    b.booking_id, p.driver_id, b.record_ts AS booking_ts, p.record_ts AS ping_ts
FROM live_bookings b
JOIN live_pings p ON b.geohash = p.geohash AND b.record_us - p.record_us BETWEEN 0 AND 5000000
