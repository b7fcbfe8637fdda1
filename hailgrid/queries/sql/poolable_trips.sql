WITH once AS (
    SELECT min(record_id) AS record_id, pickup_geohash, dropoff_geohash, pickup_epoch
    FROM live_trips WHERE is_valid GROUP BY payload, pickup_geohash, dropoff_geohash, pickup_epoch
)
SELECT a.record_id, pickup_geohash, dropoff_geohash, count(*) AS partners,
    min(abs(a.pickup_epoch - b.pickup_epoch)) AS closest_gap_ms
FROM once a JOIN once b USING (pickup_geohash, dropoff_geohash)
WHERE a.record_id <> b.record_id AND abs(a.pickup_epoch - b.pickup_epoch) <= 120000
GROUP BY ALL
