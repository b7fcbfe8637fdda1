SELECT reporting_ts, geohash,
    count(DISTINCT booking_id) AS num_requests, count(DISTINCT driver_id) AS num_drivers
FROM live_pairs
GROUP BY ALL
