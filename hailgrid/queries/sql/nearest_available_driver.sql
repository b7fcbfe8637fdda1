WITH recent AS MATERIALIZED (
    SELECT b.record_id AS booking_record_id, p.record_id AS ping_record_id, p.driver_id,
        abs(b.cell_x - p.cell_x) IN (0, 1, 32767) AND abs(b.cell_y - p.cell_y) <= 1 AS touches,
        round(12742000 * asin(sqrt(least(1,
            sin(radians(driver_latitude - booking_latitude) / 2) ^ 2
            + cos(radians(driver_latitude)) * cos(radians(booking_latitude))
            * sin(radians(driver_longitude - booking_longitude) / 2) ^ 2))))::BIGINT AS distance_m
    FROM live_bookings b
    JOIN free_sightings p ON p.record_us BETWEEN b.record_us - 5000000 AND b.record_us
), winners AS (
    SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY booking_record_id) AS nearby_drivers
    FROM recent WHERE touches
    QUALIFY row_number() OVER (
        PARTITION BY booking_record_id ORDER BY distance_m, ping_record_id
    ) = 1
)
SELECT record_id AS booking_record_id, ping_record_id, driver_id, distance_m,
    coalesce(nearby_drivers, 0) AS nearby_drivers
FROM live_bookings LEFT JOIN winners ON record_id = booking_record_id
WHERE placed
