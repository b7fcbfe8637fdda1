SELECT record_ts // 3600000 * 3600000 AS hour_ts, geohash,
    count(*) FILTER (driver_available = 1) AS free_pings,
    count(*) FILTER (driver_available = 0) AS busy_pings,
    count(*) - free_pings - busy_pings AS unknown_pings,
    count(DISTINCT driver_id) FILTER (driver_available = 1) AS free_drivers,
    free_pings / nullif(free_pings + busy_pings, 0) AS free_share
FROM live_pings
GROUP BY hour_ts, geohash
