SELECT store, (b.record_ts // 10000 + 1) * 10000 AS reporting_ts, b.geohash,
    count(DISTINCT b.booking_id) AS num_requests, count(DISTINCT p.driver_id) AS num_drivers
FROM replayed_bookings b
JOIN replayed_pings p ON b.geohash = p.geohash AND b.record_ts - p.record_ts BETWEEN 0 AND 5000,
    unnest(['index', 'table']) AS stores(store)
GROUP BY ALL
