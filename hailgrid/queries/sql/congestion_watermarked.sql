WITH valid AS (
    SELECT *, (record_ts // 5000 + 1) * 5000 AS reporting_ts FROM live_trips WHERE is_valid
), batches AS (
    SELECT arrival_day, max(max(record_ts)) OVER (
        ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 5000 AS watermark
    FROM valid GROUP BY arrival_day
)
SELECT reporting_ts, dropoff_geohash, count(*) AS trips,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration
FROM valid JOIN batches USING (arrival_day)
WHERE watermark IS NULL OR reporting_ts > watermark
GROUP BY ALL
