SELECT epoch_us(record_time) // 1000 AS record_ts, record_key, payload
FROM trip_topic
GROUP BY record_time, record_key, payload
