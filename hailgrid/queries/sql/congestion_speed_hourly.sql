WITH hourly AS (
    SELECT record_ts // 3600000 * 3600000 AS hour_ts, dropoff_geohash, count(*) AS trips,
        sum(trip_distance) / sum(hours) AS speed_mph
    FROM live_trips WHERE is_usable GROUP BY ALL
)
SELECT this.*, earlier.speed_mph AS previous_speed_mph,
    this.speed_mph / earlier.speed_mph AS speed_ratio
FROM hourly this
LEFT JOIN hourly earlier
    ON earlier.dropoff_geohash = this.dropoff_geohash AND earlier.hour_ts = this.hour_ts - 3600000
