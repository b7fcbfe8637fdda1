WITH ends AS (
    SELECT pickup_geohash AS geohash, pickup_epoch AS epoch, -1 AS flow
    FROM live_trips WHERE is_valid
    UNION ALL
    SELECT dropoff_geohash, dropoff_epoch, 1 FROM live_trips WHERE is_valid
), hourly AS (
    SELECT geohash, floor(epoch / 3600000)::BIGINT * 3600000 AS hour_ts,
        count(*) FILTER (flow < 0) AS departures, count(*) FILTER (flow > 0) AS arrivals,
        sum(flow)::BIGINT AS net_flow
    FROM ends WHERE geohash IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(net_flow) OVER (
    PARTITION BY geohash, floor(hour_ts / 86400000) ORDER BY hour_ts))::BIGINT AS day_balance
FROM hourly
