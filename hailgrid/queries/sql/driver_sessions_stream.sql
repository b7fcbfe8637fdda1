WITH gaps AS (
    SELECT *, record_us - lag(record_us) OVER (PARTITION BY driver_id ORDER BY record_us) AS gap
    FROM live_pings WHERE driver_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000)
        OVER (PARTITION BY driver_id ORDER BY record_us) AS session
    FROM gaps
)
SELECT driver_id, min(record_ts) AS start_ts, max(record_ts) AS end_ts, count(*) AS pings,
    count(*) FILTER (driver_available = 1) AS free_pings
FROM numbered
GROUP BY driver_id, session
