SELECT pickup_geohash, dropoff_geohash, count(*) AS approx_trips
FROM (
    SELECT pickup_geohash, dropoff_geohash FROM exported_trips WHERE is_valid
    UNION ALL
    SELECT pickup_geohash, dropoff_geohash FROM live_trips WHERE is_valid
)
WHERE pickup_geohash IS NOT NULL AND dropoff_geohash IS NOT NULL
GROUP BY pickup_geohash, dropoff_geohash
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
