WITH measured AS (
    SELECT record_key AS station, record_ts // 3600000 AS hour, count(*) AS readings,
        avg(temperature) AS mean
    FROM live_weather WHERE record_key IS NOT NULL AND temperature <> -9999 GROUP BY ALL
), series AS (
    SELECT station, unnest(generate_series(min(hour), max(hour))) AS hour
    FROM measured GROUP BY station
)
SELECT s.station, s.hour * 3600000 AS hour_ts, if(a.hour = s.hour, a.readings, 0) AS readings,
    if(a.hour = s.hour, a.mean, a.mean + (b.mean - a.mean) * (s.hour - a.hour) / (b.hour - a.hour))
        AS temperature
FROM series s
ASOF JOIN measured a ON a.station = s.station AND s.hour >= a.hour
ASOF JOIN measured b ON b.station = s.station AND s.hour <= b.hour
