WITH busy AS (
    SELECT *, (
        previous_available = 0 AND elapsed_ms <= 120000
        AND distance_m <= greatest(1000, elapsed_ms / 1000 * 60)
    ) IS TRUE AS continues
    FROM ping_steps WHERE driver_available = 0
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (
        PARTITION BY driver_id ORDER BY driver_last_ping, record_id ROWS UNBOUNDED PRECEDING
    ) AS hire_number
    FROM busy
)
SELECT driver_id, hire_number, min(driver_last_ping) AS start_ts, max(driver_last_ping) AS end_ts,
    first(geohash ORDER BY driver_last_ping, record_id) AS start_geohash,
    last(geohash ORDER BY driver_last_ping, record_id) AS end_geohash,
    count(*) AS pings, sum(if(continues, distance_m, 0)) AS metres
FROM numbered
GROUP BY ALL
