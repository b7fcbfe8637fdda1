WITH requests AS (
    SELECT *, count(DISTINCT record_us) OVER (PARTITION BY booking_id) AS attempts
    FROM live_bookings WHERE placed AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY record_us, record_id) = 1
), answers AS (
    SELECT b.booking_id, p.driver_id, p.record_ts - b.record_ts AS wait_ms
    FROM requests b
    JOIN free_sightings p
        ON p.geohash = b.geohash AND p.record_us - b.record_us BETWEEN 0 AND 600000000
    QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY p.record_us, p.record_id) = 1
)
SELECT booking_id, record_ts AS request_ts, geohash, attempts, driver_id, wait_ms
FROM requests LEFT JOIN answers USING (booking_id)
