SELECT record_id, record_ts, doc IS NULL AS malformed,
    pickup_epoch, pickup_latitude, pickup_longitude,
    dropoff_epoch, dropoff_latitude, dropoff_longitude, trip_distance, fare_amount, total_amount
FROM live_trips
