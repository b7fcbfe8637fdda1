WITH hourly AS (
    SELECT record_ts // 3600000 * 3600000 AS hour_ts, geohash,
        count(DISTINCT booking_id) AS num_requests, count(DISTINCT driver_id) AS num_drivers,
        num_requests - num_drivers AS shortage
    FROM live_pairs WHERE geohash IS NOT NULL GROUP BY hour_ts, geohash
)
SELECT hour_ts, (row_number() OVER (
        PARTITION BY hour_ts ORDER BY shortage DESC, num_requests DESC, geohash))::INT AS cell_rank,
    geohash, num_requests, num_drivers, shortage
FROM hourly
QUALIFY cell_rank <= 5
