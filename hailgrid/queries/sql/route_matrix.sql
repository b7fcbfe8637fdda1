SELECT pickup_geohash, dropoff_geohash, count(*) AS trips,
    quantile_cont(duration_ms, 0.5) / 60000 AS median_minutes,
    round(sum(total_amount), 2) AS revenue,
    trips / sum(trips) OVER (PARTITION BY pickup_geohash) AS origin_share
FROM exported_trips
WHERE is_valid AND pickup_geohash IS NOT NULL AND dropoff_geohash IS NOT NULL
GROUP BY pickup_geohash, dropoff_geohash
