SELECT (b.record_ts // 10000 + 1) * 10000 AS reporting_ts, b.geohash,
    count(DISTINCT b.booking_id) AS num_requests, count(DISTINCT p.driver_id) AS num_drivers
FROM live_bookings b
JOIN live_pings p ON b.geohash = p.geohash AND b.record_us - p.record_us BETWEEN 0 AND 5000000
GROUP BY ALL
