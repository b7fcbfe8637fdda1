SELECT lower(trim(condition, ' ')) AS condition,
    count(DISTINCT (reporting_ts - 10000) // 3600000) AS hours, count(*) AS surge_rows,
    avg((num_requests > num_drivers)::INT) AS short_share,
    sum(num_requests) / nullif(sum(num_drivers), 0) AS ratio
FROM cell_surge LEFT JOIN hourly_weather ON hour = (reporting_ts - 10000) // 3600000
GROUP BY 1
