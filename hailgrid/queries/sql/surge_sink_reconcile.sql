WITH truth AS (
    SELECT reporting_ts, geohash, count(DISTINCT batch_ts) AS batches,
        count(DISTINCT booking_id) AS true_requests, count(DISTINCT driver_id) AS true_drivers
    FROM live_pairs GROUP BY ALL
), per_batch AS (
    SELECT reporting_ts, geohash, batch_ts,
        count(DISTINCT booking_id) AS requests, count(DISTINCT driver_id) AS drivers
    FROM live_pairs GROUP BY ALL
), stored AS (
    SELECT reporting_ts, geohash,
        sum(requests)::BIGINT AS index_requests, sum(drivers)::BIGINT AS index_drivers,
        arg_max(requests, batch_ts) AS table_requests, arg_max(drivers, batch_ts) AS table_drivers
    FROM per_batch GROUP BY ALL
)
SELECT t.*, index_requests, index_drivers, table_requests, table_drivers
FROM truth t
JOIN stored s ON t.reporting_ts = s.reporting_ts AND t.geohash IS NOT DISTINCT FROM s.geohash
WHERE index_requests <> true_requests OR index_drivers <> true_drivers
    OR table_requests <> true_requests OR table_drivers <> true_drivers
