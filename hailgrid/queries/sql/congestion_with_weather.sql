SELECT (record_ts // 5000 + 1) * 5000 AS reporting_ts, dropoff_geohash,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration,
    condition, temperature, wind_speed
FROM live_trips LEFT JOIN hourly_weather ON hour = record_ts // 3600000
WHERE is_valid
GROUP BY ALL
