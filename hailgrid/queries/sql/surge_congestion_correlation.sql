WITH speeds AS (
    SELECT record_ts // 3600000 AS hour, dropoff_geohash AS geohash,
        sum(trip_distance) / sum(hours) AS speed
    FROM live_trips WHERE is_usable GROUP BY ALL
), pressures AS (
    SELECT record_ts // 3600000 AS hour, geohash,
        count(DISTINCT booking_id) / count(DISTINCT driver_id) AS pressure
    FROM live_pairs GROUP BY ALL HAVING count(driver_id) > 0
)
SELECT geohash, count(*) AS hours, avg(speed) AS mean_speed_mph, avg(pressure) AS mean_pressure,
    CASE WHEN count(*) >= 3 AND count(DISTINCT round(speed, 9)) > 1 AND count(DISTINCT pressure) > 1
        THEN corr(speed, pressure) END AS correlation
FROM speeds JOIN pressures USING (hour, geohash)
GROUP BY geohash
