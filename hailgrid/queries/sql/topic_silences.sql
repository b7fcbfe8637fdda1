WITH gaps AS (
    SELECT topic, lag(arrival_ts) OVER (PARTITION BY topic ORDER BY arrival_ts) AS start_ts,
        arrival_ts AS end_ts, end_ts - start_ts AS silence_ms
    FROM all_records
)
SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY silence_ms DESC, start_ts))::INT
        AS silence_rank,
    start_ts, end_ts, silence_ms
FROM gaps
WHERE silence_ms > 0
QUALIFY silence_rank <= 20
