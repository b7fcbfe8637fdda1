SELECT record_day, prefix_length,
    if(prefix_length = 0, '', left(dropoff_geohash, prefix_length)) AS area, count(*) AS trips,
    sum(trip_distance) AS total_distance, sum(hours) AS total_duration
FROM (SELECT *, unnest([6, 5, 4, 0]) AS prefix_length FROM live_trips WHERE is_valid)
GROUP BY ALL
