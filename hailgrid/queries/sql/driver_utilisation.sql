WITH states AS (
    SELECT driver_id, record_day, driver_available AS flag,
        lead(record_us) OVER track - record_us <= 120000000 AS lasts,
        if(lasts, lead(record_ts) OVER track - record_ts, 0) AS ms,
        lead(driver_available) OVER track AS next_flag
    FROM live_pings WHERE driver_id IS NOT NULL AND driver_available IN (0, 1)
    WINDOW track AS (PARTITION BY driver_id ORDER BY record_us, record_id)
)
SELECT driver_id, record_day, count(*) AS pings,
    sum(ms * flag)::BIGINT AS free_ms, sum(ms * (1 - flag))::BIGINT AS busy_ms,
    count(*) FILTER (lasts AND flag = 1 AND next_flag = 0) AS hires,
    busy_ms / nullif(free_ms + busy_ms, 0) AS utilisation
FROM states
GROUP BY driver_id, record_day
