SELECT record_id, driver_id, record_ts,
    ('0x' || left(sha256(driver_id), 8))::BIGINT / 4294967296 AS draw
FROM live_pings
WHERE draw > 0.5
