WITH fares AS (
    SELECT record_id, floor(trip_distance)::INT AS mile_band, fare_amount,
        quantile_cont(fare_amount, 0.25) OVER (PARTITION BY mile_band) AS q1,
        quantile_cont(fare_amount, 0.75) OVER (PARTITION BY mile_band) AS q3
    FROM live_trips WHERE is_usable
)
SELECT *, CASE WHEN fare_amount < q1 - 3 * (q3 - q1) THEN 'low'
    WHEN fare_amount > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM fares
WHERE side IS NOT NULL
