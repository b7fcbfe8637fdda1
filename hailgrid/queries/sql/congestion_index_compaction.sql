WITH partials AS (
    SELECT batch_ts, record_day AS report_day, record_ts // 5000 * 5000 AS start_ts,
        dropoff_geohash, sum(trip_distance) AS distance, sum(hours) AS duration
    FROM live_trips
    WHERE is_valid
    GROUP BY ALL
), sized AS (
    SELECT *,
        if(report_day <= (SELECT max(arrival_day) - 7 FROM live_trips), 3600, 5) AS bucket_seconds
    FROM partials
)
SELECT report_day, bucket_seconds,
    (start_ts // (bucket_seconds * 1000) + 1) * bucket_seconds * 1000 AS reporting_ts,
    dropoff_geohash, count(*) AS partial_rows, sum(distance) AS total_distance,
    sum(duration) AS total_duration
FROM sized
GROUP BY ALL
