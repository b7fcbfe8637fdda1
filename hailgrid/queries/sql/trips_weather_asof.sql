WITH known AS (
    SELECT * FROM live_weather WHERE condition IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY record_ts)
), latest AS (
    SELECT t.record_id, w.record_id AS weather_record_id, t.pickup_epoch - w.record_ts AS age_ms,
        w.condition, w.temperature
    FROM live_trips t ASOF JOIN known w ON t.pickup_epoch >= w.record_ts
)
SELECT t.record_id, weather_record_id, age_ms, condition, temperature
FROM live_trips t LEFT JOIN latest l ON l.record_id = t.record_id AND age_ms <= 10800000
WHERE is_valid
