SELECT record_ts // 3600000 * 3600000 AS hour_ts, dropoff_geohash, count(*) AS trips,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration,
    count(DISTINCT arrival_day) AS loads, max(arrival_day) AS last_load
FROM live_trips
WHERE is_valid
GROUP BY ALL
