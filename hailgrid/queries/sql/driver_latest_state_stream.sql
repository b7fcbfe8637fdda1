SELECT driver_id, record_id, driver_last_ping, driver_available,
    driver_latitude, driver_longitude, geohash
FROM live_pings
WHERE placed AND driver_id IS NOT NULL AND driver_last_ping IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id ORDER BY driver_last_ping DESC, record_id DESC
) = 1
