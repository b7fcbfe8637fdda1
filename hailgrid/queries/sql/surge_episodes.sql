WITH short AS (
    SELECT *, num_requests - num_drivers AS shortage,
        reporting_ts - 10000 * row_number() OVER (PARTITION BY geohash ORDER BY reporting_ts) AS run
    FROM cell_surge WHERE num_requests > num_drivers
)
SELECT geohash, min(reporting_ts) - 10000 AS start_ts, max(reporting_ts) AS end_ts,
    count(*) AS buckets, max(shortage) AS peak_shortage, sum(shortage)::BIGINT AS total_shortage
FROM short
GROUP BY geohash, run
