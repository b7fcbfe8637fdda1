SELECT record_ts // 3600000 * 3600000 AS start_ts, start_ts + 3600000 AS end_ts,
    condition, dew_point, humidity, temperature, wind_speed
FROM live_weather
