"""Network analysis of cells connected by trips: routes, flows, hubs, hotspots and zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, HOUR, MINUTE, bucket_start
from hailgrid.functions.geo import (
    cell_centre,
    geohash_to_cell_id,
    geohash,
    coordinates_in_range,
)
from hailgrid.functions.trips import PICKUP, ROUTE, has_both_cells, is_usable, is_valid
from hailgrid.operators.communities import find_communities
from hailgrid.operators.graph import (
    find_components_in_single_task,
    page_rank,
    shortest_paths,
)
from hailgrid.operators.matching import match_closest_first
from hailgrid.operators.percentiles import exact_percentiles
from hailgrid.operators.spatial import explode_neighbours
from hailgrid.workspace import materialize, compute_scalar_aggregate

# A heavy route carries at least 1/N of all trips, where N is this divisor.
HEAVY_ROUTE_SHARE_DIVISOR = 1000

DURATION_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# A quantile's rank error is at most 1/accuracy of the cell's trip count.
_QUANTILE_ACCURACY = 1000

TILE_PRECISION = 7
# A dense tile needs both the minimum pickup count and at least 1/divisor of all pickups.
DENSE_TILE_MIN_PICKUPS = 2
DENSE_TILE_SHARE_DIVISOR = 20_000


def route_counts(trips: DataFrame) -> DataFrame:
    """Count valid trips per origin-destination cell pair and materialize the result."""
    valid_trips = trips.filter(is_valid() & has_both_cells())
    return materialize(
        valid_trips.groupBy(*ROUTE).agg(F.count("*").alias("trips")), "routes"
    )


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, median minutes, revenue and share of its origin's trips."""
    valid_trips = trips.filter(is_valid() & has_both_cells())
    routes = materialize(
        exact_percentiles(
            valid_trips, ROUTE, "duration_ms", {"median_ms": 0.5}, sums=["total_amount"]
        ),
        "routes",
    )
    origin_totals = routes.groupBy("pickup_geohash").agg(
        F.sum("size").alias("origin_trips")
    )
    return routes.join(origin_totals, "pickup_geohash").selectExpr(
        *ROUTE,
        "size AS trips",
        f"median_ms / {MINUTE} AS median_minutes",
        "round(total_amount, 2) AS revenue",
        "size / origin_trips AS origin_share",
    )


def heavy_routes(trips: DataFrame) -> DataFrame:
    """Return the routes that carry at least 0.1% of all trips.

    Counts are partially aggregated before the shuffle and geography bounds the number of routes,
    so exact counting costs no more than a sketch would.
    """
    routes = route_counts(trips)
    return routes.filter(
        F.col("trips") * HEAVY_ROUTE_SHARE_DIVISOR
        >= compute_scalar_aggregate(routes, F.sum("trips"))
    )


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles of valid trips per pickup cell."""
    probabilities = list(DURATION_QUANTILES.values())
    quantiles = F.percentile_approx("duration_ms", probabilities, _QUANTILE_ACCURACY)
    return (
        trips.filter(is_valid())
        .groupBy("pickup_geohash")
        .agg(
            F.count("*").alias("trips"),
            *(quantiles[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)),
        )
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per cell and hour, with the day's cumulative net flow."""
    endpoints = trips.filter(is_valid()).selectExpr(
        "stack(2, false, pickup_epoch, pickup_latitude, pickup_longitude,"
        " true, dropoff_epoch, dropoff_latitude, dropoff_longitude)"
        " AS (arrives, time, latitude, longitude)"
    )
    day_window = Window.partitionBy("geohash", bucket_start("hour_ts", DAY)).orderBy(
        "hour_ts"
    )
    return (
        endpoints.filter(coordinates_in_range("latitude", "longitude"))
        .groupBy(
            geohash("latitude", "longitude").alias("geohash"),
            bucket_start("time", HOUR).alias("hour_ts"),
        )
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )


def rebalancing_moves(trips: DataFrame) -> DataFrame:
    """Compute how many `cars` to move from surplus cells to deficit cells each hour.

    Cells are matched greedily by ascending `distance_m` between their centres, with no distance
    limit, until either side is exhausted. Unmatched deficits have a null `from_geohash`.
    """
    cells = (
        net_flow(trips)
        .filter("net_flow != 0")
        .withColumn("cell", geohash_to_cell_id("geohash"))
    )
    imbalances = cells.select(
        "hour_ts",
        (F.col("net_flow") < 0).alias("is_seeker"),
        F.col("geohash").alias("id"),
        *cell_centre("cell"),
        F.abs("net_flow").alias("units"),
    )
    return match_closest_first(imbalances, ["hour_ts"]).selectExpr(
        "hour_ts",
        "partner AS from_geohash",
        "id AS to_geohash",
        "units AS cars",
        "distance_m",
    )


def flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each cell's PageRank in the route graph, weighted by trip count."""
    edges = route_counts(trips).toDF("source", "target", "weight")
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, in)"
        )
        .groupBy("node")
        .agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    )
    return weighted_degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "geohash"
    )


def travel_times_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the cell with the most pickups, using median route durations."""
    medians = exact_percentiles(
        trips.filter(is_usable()),
        ROUTE,
        "duration_ms",
        {"weight": 0.5},
        interpolate=False,
    )
    edges = materialize(medians.toDF("source", "target", "trips", "weight"), "legs")
    hub = (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("trips").alias("pickups"))
        .orderBy(F.desc("pickups"), "node")
        .limit(1)
    )
    return shortest_paths(edges, hub).toDF("geohash", "travel_ms", "legs")


def pickup_hotspots(trips: DataFrame) -> DataFrame:
    """Group dense pickup tiles that share an edge or corner into connected regions."""
    tiles = materialize(
        trips.filter(is_valid() & coordinates_in_range(*PICKUP))
        .groupBy(geohash(*PICKUP, TILE_PRECISION).alias("tile"))
        .agg(F.count("*").alias("pickups")),
        "tiles",
    )
    pickups = F.col("pickups")
    dense_tiles = tiles.filter(
        (pickups >= DENSE_TILE_MIN_PICKUPS)
        & (
            pickups * DENSE_TILE_SHARE_DIVISOR
            >= compute_scalar_aggregate(tiles, F.sum(pickups))
        )
    ).withColumn("cell", geohash_to_cell_id("tile", TILE_PRECISION))
    # The density threshold caps the graph at 20,000 tiles with up to nine edges each, at any scale.
    neighbours = explode_neighbours(
        dense_tiles.selectExpr("tile AS source", "cell"), "cell", TILE_PRECISION
    )
    targets = F.broadcast(dense_tiles.selectExpr("tile AS target", "cell AS neighbour"))
    regions = find_components_in_single_task(neighbours.join(targets, "neighbour"))
    region_window = Window.partitionBy("region_id")
    return dense_tiles.join(
        F.broadcast(regions.toDF("tile", "region_id")), "tile"
    ).select(
        "tile",
        "pickups",
        "region_id",
        F.count("*").over(region_window).alias("region_tiles"),
        F.sum(pickups).over(region_window).alias("region_pickups"),
    )


def operating_zones(trips: DataFrame) -> DataFrame:
    """Group cells into zones by community detection on routes, seeded with geohash prefixes."""
    edges = (
        route_counts(trips)
        .toDF("source", "target", "weight")
        .filter("source != target")
    )
    geohash_prefixes = [F.substring("node", 1, length) for length in (5, 4)]
    return find_communities(edges, geohash_prefixes).toDF(
        "geohash", "trip_ends", "zone_id"
    )
