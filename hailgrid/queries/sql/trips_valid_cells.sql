SELECT record_id, record_ts, duration_ms, trip_distance, pickup_geohash, dropoff_geohash
FROM live_trips
WHERE is_valid
