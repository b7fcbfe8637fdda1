WITH baselines AS (
    SELECT dropoff_geohash, sum(trip_distance) / sum(hours) AS baseline_mph
    FROM exported_trips WHERE is_usable GROUP BY ALL
), buckets AS (
    SELECT (record_ts // 300000 + 1) * 300000 AS reporting_ts, dropoff_geohash, count(*) AS trips,
        sum(trip_distance) / sum(hours) AS speed_mph
    FROM live_trips WHERE is_usable GROUP BY ALL
)
SELECT buckets.*, baseline_mph
FROM buckets JOIN baselines USING (dropoff_geohash)
WHERE trips >= 2 AND speed_mph < 0.7 * baseline_mph
