SELECT (floor(dropoff_epoch / 5000)::BIGINT + 1) * 5000 AS reporting_ts, dropoff_geohash,
    epoch_ms(dropoff_epoch)::DATE AS report_day,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration
FROM exported_trips
WHERE is_valid
GROUP BY ALL
