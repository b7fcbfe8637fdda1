WITH latest AS (
    SELECT record_id, reporting_ts, num_requests, num_drivers
    FROM live_trips
    JOIN cell_surge ON geohash = pickup_geohash AND pickup_epoch - reporting_ts BETWEEN 0 AND 300000
    QUALIFY reporting_ts = max(reporting_ts) OVER (PARTITION BY record_id)
)
SELECT record_id, pickup_geohash, reporting_ts, num_requests, num_drivers
FROM live_trips LEFT JOIN latest USING (record_id)
WHERE is_valid
