SELECT start_epoch, start_epoch + 3599999 AS end_epoch,
    temperature::FLOAT AS temperature, dew_point::FLOAT AS dew_point,
    humidity::FLOAT AS humidity, wind_speed::FLOAT AS wind_speed, condition
FROM exported_weather
