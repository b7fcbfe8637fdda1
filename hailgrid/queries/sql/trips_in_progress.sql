WITH changes AS (
    SELECT pickup_epoch AS epoch, 1 AS change FROM live_trips WHERE is_valid
    UNION ALL
    SELECT dropoff_epoch, -1 FROM live_trips WHERE is_valid
), levels AS (
    SELECT *, (sum(change) OVER (ORDER BY epoch))::BIGINT AS under_way
    FROM (
        SELECT * FROM changes UNION ALL SELECT floor(epoch / 60000)::BIGINT * 60000, 0 FROM changes
    )
)
SELECT floor(epoch / 60000)::BIGINT * 60000 AS minute_ts,
    count(*) FILTER (change = 1) AS started, count(*) FILTER (change = -1) AS ended,
    arg_max(under_way, epoch) AS open_at_end, max(under_way) AS peak
FROM levels
GROUP BY ALL
