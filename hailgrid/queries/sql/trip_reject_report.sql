WITH outcomes AS (
    SELECT record_day, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (dropoff_epoch > pickup_epoch) IS NOT TRUE THEN 'bad_duration'
        WHEN pickup_has_fix IS NOT TRUE THEN 'no_pickup_fix'
        WHEN dropoff_has_fix IS NOT TRUE THEN 'no_dropoff_fix'
        WHEN dropoff_geohash IS NULL THEN 'kept_without_cell'
        ELSE 'kept' END AS outcome
    FROM live_trips
)
SELECT record_day, outcome, count(*) AS records,
    records / sum(records) OVER (PARTITION BY record_day) AS share
FROM outcomes
GROUP BY record_day, outcome
