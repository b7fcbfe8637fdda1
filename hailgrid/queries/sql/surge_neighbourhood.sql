WITH coded AS (
    SELECT record_ts // 900000 * 900000 AS start_ts, geohash, booking_id, driver_id, list_sum([
        (strpos('0123456789bcdefghjkmnpqrstuvwxyz', geohash[i]) - 1) << (30 - 5 * i)
        FOR i IN range(1, 7)])::BIGINT AS code
    FROM live_pairs WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')
), gridded AS (
    SELECT *, list_sum([((code >> (2 * i + 1)) & 1) << i FOR i IN range(15)]) AS x,
        list_sum([((code >> (2 * i)) & 1) << i FOR i IN range(15)]) AS y
    FROM coded
)
SELECT c.start_ts, c.geohash,
    count(DISTINCT booking_id) FILTER (n.geohash = c.geohash) AS num_requests,
    count(DISTINCT driver_id) FILTER (n.geohash = c.geohash) AS num_drivers,
    count(DISTINCT booking_id) AS area_requests, count(DISTINCT driver_id) AS area_drivers,
    count(DISTINCT n.geohash)::INT AS area_cells
FROM (SELECT DISTINCT start_ts, geohash, x, y FROM gridded) c
JOIN gridded n
    ON n.start_ts = c.start_ts AND abs(n.y - c.y) <= 1 AND abs(n.x - c.x) IN (0, 1, 32767)
GROUP BY ALL
