SELECT batch_ts, (record_ts // 5000 + 1) * 5000 AS reporting_ts, dropoff_geohash,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration
FROM live_trips
WHERE is_valid
GROUP BY ALL
