WITH stamped AS (
    SELECT *, epoch_ms(TIMESTAMP '2024-04-01') + (row_number() OVER (
        ORDER BY pickup_epoch NULLS FIRST, dropoff_epoch NULLS FIRST,
            pickup_latitude NULLS FIRST, pickup_longitude NULLS FIRST,
            dropoff_latitude NULLS FIRST, dropoff_longitude NULLS FIRST, trip_distance NULLS FIRST
    ) - 1) // 100 * 2000 AS record_ts
    FROM exported_trips
)
SELECT (record_ts // 5000 + 1) * 5000 AS reporting_ts, dropoff_geohash,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration
FROM stamped
WHERE is_valid
GROUP BY ALL
