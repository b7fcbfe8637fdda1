SELECT pickup_epoch, dropoff_epoch, pickup_latitude, pickup_longitude,
    dropoff_latitude, dropoff_longitude, trip_distance::FLOAT AS trip_distance,
    fare_amount::FLOAT AS fare_amount, total_amount::FLOAT AS total_amount
FROM exported_trips
