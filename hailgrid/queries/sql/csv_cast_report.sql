WITH cells AS (
    SELECT 'trip_csv' AS table_name, cell.*
    FROM exported_trips, LATERAL (VALUES
        ('tpep_pickup_datetime', raw.tpep_pickup_datetime, pickup_epoch::DOUBLE),
        ('tpep_dropoff_datetime', raw.tpep_dropoff_datetime, dropoff_epoch),
        ('pickup_latitude', raw.pickup_latitude, pickup_latitude),
        ('pickup_longitude', raw.pickup_longitude, pickup_longitude),
        ('dropoff_latitude', raw.dropoff_latitude, dropoff_latitude),
        ('dropoff_longitude', raw.dropoff_longitude, dropoff_longitude),
        ('trip_distance', raw.trip_distance, trip_distance),
        ('fare_amount', raw.fare_amount, fare_amount),
        ('total_amount', raw.total_amount, total_amount)) AS cell(column_name, text, value)
    UNION ALL
    SELECT 'weather_csv', cell.*
    FROM exported_weather, LATERAL (VALUES
        ('temperature_f', raw.temperature_f, temperature),
        ('dew_point_f', raw.dew_point_f, dew_point),
        ('humidity', raw.humidity, humidity),
        ('wind_speed_mph', raw.wind_speed_mph, wind_speed)) AS cell(column_name, text, value)
)
SELECT table_name, column_name, count(*) - count(text) AS null_rows,
    count(text) - count(value) AS unreadable_rows, count(value) AS readable_rows,
    min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
