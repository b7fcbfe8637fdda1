WITH stored AS (
    SELECT 'congestion' AS table_name, record_day, (record_ts // 5000 + 1) * 5000 AS ts,
        sum(trip_distance) AS control
    FROM live_trips WHERE is_valid GROUP BY record_day, ts, dropoff_geohash
    UNION ALL
    SELECT 'surge', record_day, reporting_ts, count(DISTINCT booking_id) + count(DISTINCT driver_id)
    FROM live_pairs GROUP BY record_day, reporting_ts, geohash
    UNION ALL
    SELECT 'weather', record_day, record_ts // 3600000 * 3600000, (temperature IS NOT NULL)::INT
    FROM live_weather
)
SELECT table_name, record_day AS report_day, count(*) AS row_count,
    min(ts) AS first_ts, max(ts) AS last_ts, coalesce(sum(control), 0) AS control_total
FROM stored
GROUP BY ALL
