SELECT topic, arrival_day, count(*) AS records, count(*) FILTER (lag_ms > 5000) AS late_5s,
    count(*) FILTER (lag_ms > 60000) AS late_1m, count(*) FILTER (lag_ms > 3600000) AS late_1h,
    max(lag_ms) AS max_lag_ms
FROM lagged_records
GROUP BY ALL
