SELECT dropoff_geohash, isodow(epoch_ms(dropoff_epoch))::INT AS weekday,
    hour(epoch_ms(dropoff_epoch))::INT AS hour_of_day, count(*) AS trips,
    count(DISTINCT epoch_ms(dropoff_epoch)::DATE) AS active_days,
    sum(trip_distance) / sum(hours) AS speed_mph,
    trips / sum(trips) OVER (PARTITION BY dropoff_geohash) AS trip_share
FROM exported_trips
WHERE is_usable
GROUP BY dropoff_geohash, weekday, hour_of_day
