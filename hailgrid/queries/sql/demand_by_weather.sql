WITH conditions AS (
    SELECT start_epoch, lower(trim(condition, ' ')) AS sky
    FROM exported_weather WHERE condition IS NOT NULL GROUP BY start_epoch, sky
    QUALIFY row_number() OVER (PARTITION BY start_epoch ORDER BY count(*) DESC, sky) = 1
)
SELECT sky AS condition, count(DISTINCT floor(pickup_epoch / 3600000)) AS hours, count(*) AS trips,
    count(*) / count(DISTINCT floor(pickup_epoch / 3600000)) AS trips_per_hour,
    sum(trip_distance) / sum(t.hours) AS speed_mph
FROM exported_trips t
LEFT JOIN conditions ON start_epoch = floor(pickup_epoch / 3600000)::BIGINT * 3600000
WHERE is_usable
GROUP BY sky
