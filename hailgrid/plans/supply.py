"""Driver supply and booking demand: balance, waiting time, dispatch and staging points."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import MICROS_PER_MS, MINUTE, bucket_number, bucket_start
from hailgrid.functions.geo import geohash, is_valid_position
from hailgrid.operators.asof import asof_join
from hailgrid.operators.clustering import (
    Centroid,
    centroid_aggregates,
    refine_centroids,
)
from hailgrid.operators.matching import match_closest_first
from hailgrid.plans import surge
from hailgrid.plans.drivers import is_free
from hailgrid.workspace import cached

MAX_WAIT_MS = 10 * MINUTE


@dataclass(frozen=True)
class ServiceArea:
    """A latitude/longitude bounding box with inclusive bounds.

    `longitude_weight` is the squared length of a degree of longitude, in degrees of latitude.
    """

    south: float
    north: float
    west: float
    east: float
    longitude_weight: float


def requests(bookings: DataFrame) -> DataFrame:
    return bookings.filter(is_valid_position() & F.col("booking_id").isNotNull())


def filter_free_pings(pings: DataFrame) -> DataFrame:
    return pings.filter(
        is_valid_position() & F.col("driver_id").isNotNull() & is_free()
    )


def _union_requests_and_free_pings(bookings: DataFrame, pings: DataFrame) -> DataFrame:
    """Union requests and free-driver pings, with `is_request` and the booking or driver `id`."""
    common_columns = ("record_id", "record_ts", "latitude", "longitude", "geohash")
    demand = requests(bookings).selectExpr(
        *common_columns, "true AS is_request", "booking_id AS id"
    )
    return demand.union(
        filter_free_pings(pings).selectExpr(*common_columns, "false", "driver_id")
    )


def compute_supply_demand_balance(bookings: DataFrame, pings: DataFrame) -> DataFrame:
    """Count distinct requests and free drivers per minute and cell, even if one count is zero."""
    minute = bucket_start("record_ts", MINUTE).alias("minute_ts")
    demand = F.count_if("is_request")
    supply = F.count_if(~F.col("is_request"))
    return (
        _union_requests_and_free_pings(bookings, pings)
        .select(minute, "geohash", "is_request", "id")
        .distinct()
        .groupBy("minute_ts", "geohash")
        .agg(
            demand.alias("num_requests"),
            supply.alias("free_drivers"),
            (demand - supply).alias("shortage"),
            F.try_divide(demand, supply).alias("ratio"),
        )
    )


def compute_waiting_times(bookings: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute each booking's wait from first attempt to the next free-driver ping in its cell."""
    # Pre-aggregate to one row per attempt to reduce skew when many records share a booking id.
    first_attempts = (
        requests(bookings)
        .groupBy("booking_id", "record_us")
        .agg(
            F.min("record_id").alias("id"),
            *(
                F.min_by(axis, "record_id").alias(axis)
                for axis in ("latitude", "longitude")
            ),
        )
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min("record_us").alias("time"),
            *(
                F.min_by(name, "record_us").alias(name)
                for name in ("id", "latitude", "longitude")
            ),
        )
        .withColumn("geohash", geohash("latitude", "longitude"))
        .drop("latitude", "longitude")
    )
    free_pings = filter_free_pings(pings).selectExpr(
        "geohash", "record_us AS time", "record_id AS id", "driver_id"
    )
    tolerance_us = MAX_WAIT_MS * MICROS_PER_MS
    request_ts, ping_ts = (
        bucket_number(time, MICROS_PER_MS) for time in ("time", "fact.time")
    )
    return asof_join(
        first_attempts, free_pings, ["geohash"], tolerance_us, forward=True
    ).select(
        "booking_id",
        request_ts.alias("request_ts"),
        "geohash",
        "attempts",
        "fact.driver_id",
        (ping_ts - request_ts).alias("wait_ms"),
    )


def dispatch(bookings: DataFrame, pings: DataFrame) -> DataFrame:
    """Match free drivers to bookings one-to-one, closest first, per cell and 10-second bucket.

    Each driver and booking uses the position from its lowest `record_id` in that cell and bucket.
    """
    group_keys = ["reporting_ts", "geohash"]
    candidates = (
        _union_requests_and_free_pings(bookings, pings)
        .groupBy(
            surge.reporting_ts(),
            "geohash",
            F.col("is_request").alias("is_seeker"),
            "id",
        )
        .agg(
            *(
                F.min_by(axis, "record_id").alias(axis)
                for axis in ("latitude", "longitude")
            )
        )
        .withColumn("units", F.lit(1))
    )
    return match_closest_first(candidates, group_keys).selectExpr(
        *group_keys, "id AS booking_id", "partner AS driver_id", "distance_m"
    )


def find_staging_points(
    bookings: DataFrame, area: ServiceArea, num_clusters: int = 20, iterations: int = 10
) -> DataFrame:
    """Find staging points by running k-means on the area's requests, seeded from its top cells."""
    points_in_area = bookings.select("latitude", "longitude").filter(
        F.col("latitude").between(area.south, area.north)
        & F.col("longitude").between(area.west, area.east)
    )
    with cached(points_in_area) as points:
        busiest_cells = (
            points.groupBy(geohash("latitude", "longitude").alias("geohash"))
            .agg(*centroid_aggregates())
            .orderBy(F.desc("points"), "geohash")
            .take(num_clusters)
        )
        initial_centroids = [Centroid(*cell_stats) for _, *cell_stats in busiest_cells]
        centroids = refine_centroids(
            points, initial_centroids, iterations, area.longitude_weight
        )
    columns = {
        "point_id": pa.array(range(1, len(centroids) + 1), "int32"),
        "latitude": pa.array([centroid.latitude for centroid in centroids], "double"),
        "longitude": pa.array([centroid.longitude for centroid in centroids], "double"),
        "bookings": pa.array([centroid.points for centroid in centroids], "int64"),
    }
    return bookings.sparkSession.createDataFrame(pa.table(columns))
