WITH RECURSIVE dense AS (
    SELECT pickup_tile AS tile, pickup_tile_x AS x, pickup_tile_y AS y, count(*) AS pickups
    FROM live_trips WHERE is_valid AND pickup_tile IS NOT NULL GROUP BY tile, x, y
    QUALIFY count(*) >= 2 AND 20000 * count(*) >= sum(count(*)) OVER ()
), touching AS MATERIALIZED (
    SELECT a.tile, b.tile AS other
    FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 262143)
), reach(origin, tile) AS (
    SELECT tile, tile FROM touching GROUP BY tile HAVING tile = min(other)
    UNION
    SELECT origin, other FROM reach JOIN touching USING (tile)
), regions AS (
    SELECT tile, min(origin) AS region_id FROM reach GROUP BY tile
)
SELECT tile, pickups, region_id, count(*) OVER (PARTITION BY region_id) AS region_tiles,
    (sum(pickups) OVER (PARTITION BY region_id))::BIGINT AS region_pickups
FROM dense JOIN regions USING (tile)
