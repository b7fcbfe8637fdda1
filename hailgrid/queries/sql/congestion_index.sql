WITH free_flow AS (
    SELECT dropoff_geohash, quantile_cont(trip_distance / hours, 0.85) AS free_flow_mph
    FROM live_trips WHERE is_usable GROUP BY ALL
), hourly AS (
    SELECT record_ts // 3600000 * 3600000 AS hour_ts, dropoff_geohash, count(*) AS trips,
        quantile_cont(trip_distance / hours, 0.5) AS median_mph
    FROM live_trips WHERE is_usable GROUP BY ALL
)
SELECT hourly.*, free_flow_mph, free_flow_mph / median_mph AS slowdown
FROM hourly JOIN free_flow USING (dropoff_geohash)
