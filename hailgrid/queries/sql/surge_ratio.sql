SELECT s.*, s.num_requests / nullif(s.num_drivers, 0) AS ratio,
    sum(recent.num_requests) / nullif(sum(recent.num_drivers), 0) AS smoothed_ratio
FROM cell_surge s
JOIN cell_surge recent
    ON recent.geohash = s.geohash AND s.reporting_ts - recent.reporting_ts BETWEEN 0 AND 50000
GROUP BY s.reporting_ts, s.geohash, s.num_requests, s.num_drivers
