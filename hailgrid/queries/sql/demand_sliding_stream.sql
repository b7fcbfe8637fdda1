SELECT (record_ts // 60000 - minutes_back) * 60000 AS start_ts,
    start_ts + 300000 AS end_ts, geohash,
    count(*) AS records, count(DISTINCT booking_id) AS num_requests
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM live_bookings)
WHERE placed AND booking_id IS NOT NULL
GROUP BY start_ts, geohash
