SELECT reporting_ts, geohash, count(DISTINCT booking_id) AS num_requests,
    count(DISTINCT driver_id) AS num_drivers, batch_ts
FROM live_pairs
GROUP BY reporting_ts, geohash, batch_ts
QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY reporting_ts, geohash)
