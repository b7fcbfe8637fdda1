-- Commas inside quotes are hidden behind a control character while the line is split.
WITH hidden AS (
    SELECT file_name, array_to_string(list_transform(
        string_split(line_text, '"'),
        lambda part, i: if(i % 2 = 0, replace(part, ',', chr(1)), part)
    ), '"') AS line
    FROM trip_lines WHERE trim(line_text, ' ') <> ''
), split AS (
    SELECT file_name, [
        nullif(replace(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), chr(1), ','), '')
        FOR f IN string_split(line, ',')] AS f
    FROM hidden
)
SELECT file_name, f[1] AS tpep_pickup_datetime, f[2] AS tpep_dropoff_datetime,
    f[3] AS pickup_latitude, f[4] AS pickup_longitude, f[5] AS dropoff_latitude,
    f[6] AS dropoff_longitude, f[7] AS trip_distance, f[8] AS fare_amount, f[9] AS total_amount,
    f[10] AS passenger_count, f[11] AS remarks, len(f) <> 11 AS malformed
FROM split
WHERE f[1] IS DISTINCT FROM 'tpep_pickup_datetime'
