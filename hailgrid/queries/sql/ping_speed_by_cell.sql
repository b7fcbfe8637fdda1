SELECT floor(driver_last_ping / 3600000)::BIGINT * 3600000 AS hour_ts, geohash, count(*) AS steps,
    sum(distance_m) AS metres, sum(elapsed_ms) / 1000 AS seconds,
    metres / seconds * 3600 / 1609.344 AS speed_mph
FROM ping_steps
WHERE driver_available = 0 AND previous_available = 0 AND elapsed_ms BETWEEN 1000 AND 120000
    AND distance_m / (elapsed_ms / 1000) <= 60
GROUP BY hour_ts, geohash
