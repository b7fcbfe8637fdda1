WITH sorted AS (
    SELECT topic, count(*) AS records, list(lag_ms ORDER BY lag_ms) AS lags
    FROM lagged_records GROUP BY topic
)
SELECT topic, records,
    lags[1 + floor((records - 1) * 0.95::DOUBLE)::BIGINT] AS p95_lag_ms,
    lags[1 + floor((records - 1) * 0.99::DOUBLE)::BIGINT] AS p99_lag_ms,
    lags[1 + floor((records - 1) * 0.999::DOUBLE)::BIGINT] AS p999_lag_ms
FROM sorted
