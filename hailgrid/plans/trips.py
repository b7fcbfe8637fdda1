"""Trip-level reports and concurrent trip counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import MINUTE, bucket_start
from hailgrid.functions.trips import ROUTE, has_both_cells, is_usable, is_valid
from hailgrid.operators.asof import asof_join
from hailgrid.operators.intervals import assign_time_blocks
from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.operators.percentiles import exact_percentiles
from hailgrid.plans import surge
from hailgrid.workspace import materialize

SURGE_TTL_MS = 5 * MINUTE
POOLING_WINDOW_MS = 2 * MINUTE
# A fare is an outlier if it is over this many interquartile ranges outside its band's quartiles.
IQR_MULTIPLIER = 3

_POOLING_BLOCK_MS = 30 * MINUTE


def deduplicate_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by payload, returning the lowest `record_id` and payload-derived `columns`."""
    by_payload = trips.groupBy(F.unhex(F.sha2("payload", 256)), *columns)
    return by_payload.agg(F.min("record_id").alias("record_id")).select(
        "record_id", *columns
    )


def get_valid_trips_with_cells(trips: DataFrame) -> DataFrame:
    """Return valid trips with their duration and their pickup and dropoff cells."""
    valid_trips = trips.filter(is_valid())
    return valid_trips.select(
        "record_id", "record_ts", "duration_ms", "trip_distance", *ROUTE
    )


def surge_at_pickup(trips: DataFrame, pairs: DataFrame) -> DataFrame:
    """As-of join each valid trip to its pickup cell's latest surge counts within `SURGE_TTL_MS`."""
    pickups = trips.filter(is_valid()).selectExpr(
        "pickup_geohash AS geohash", "pickup_epoch AS time", "record_id AS id"
    )
    surge_counts = surge.cell_counts(pairs).selectExpr(
        "geohash", "reporting_ts AS time", "0L AS id", "num_requests", "num_drivers"
    )
    return asof_join(pickups, surge_counts, ["geohash"], SURGE_TTL_MS).selectExpr(
        "id AS record_id",
        "geohash AS pickup_geohash",
        "fact.time AS reporting_ts",
        "fact.num_requests",
        "fact.num_drivers",
    )


def count_in_progress(trips: DataFrame) -> DataFrame:
    """Count started, ended, open and peak concurrent trips per minute with a pickup or dropoff."""
    event_counts = (
        trips.filter(is_valid())
        .selectExpr(
            "stack(2, pickup_epoch, 1, 0, dropoff_epoch, 0, 1) AS (time, started, ended)"
        )
        .groupBy("time")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
        .withColumn("minute_ts", bucket_start("time", MINUTE))
    )
    net_change = F.col("started") - F.col("ended")
    # Window partitions are bounded: a minute has at most 60,000 distinct timestamps.
    minute_window = Window.partitionBy("minute_ts").orderBy("time")
    # The carried-over count can be the peak, unless it changes at the minute's first millisecond.
    opening_delta = F.when(F.min("time") > F.col("minute_ts"), 0)
    per_minute = (
        event_counts.withColumn("rise", F.sum(net_change).over(minute_window))
        .groupBy("minute_ts")
        .agg(
            F.sum("started").alias("started"),
            F.sum("ended").alias("ended"),
            F.sum(net_change).alias("net"),
            F.greatest(F.max("rise"), opening_delta).alias("rise"),
        )
    )
    return ordered_scan(
        per_minute, [], ["minute_ts"], carried=sum_before("net")
    ).selectExpr(
        "minute_ts",
        "started",
        "ended",
        "carried + net AS open_at_end",
        "carried + rise AS peak",
    )


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Find usable trips whose fare is an IQR outlier within their one-mile distance band."""
    fares = trips.filter(is_usable() & F.col("fare_amount").isNotNull()).selectExpr(
        "record_id", "int(floor(trip_distance)) AS mile_band", "fare_amount"
    )
    fares = materialize(fares, "fares")
    quartiles = exact_percentiles(
        fares, ["mile_band"], "fare_amount", {"q1": 0.25, "q3": 0.75}
    )
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fare = F.col("fare_amount")
    side = F.when(fare < F.col("q1") - margin, "low").when(
        fare > F.col("q3") + margin, "high"
    )
    # Safe to broadcast: usable trips are at most 100 miles long, so there are at most 101 bands.
    return (
        fares.join(F.broadcast(quartiles), "mile_band")
        .select("record_id", "mile_band", "fare_amount", "q1", "q3", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def find_poolable_trips(trips: DataFrame) -> DataFrame:
    """Find trips that start within two minutes of another trip on the same route.

    Returns each trip's partner count and smallest pickup gap, after deduplicating by payload.
    Partners are counted as a difference of running totals over each route's pickup times, which
    avoids a pairwise self-join.
    """
    pickup_keys = [*ROUTE, "pickup_epoch"]
    distinct_trips = materialize(
        trips.filter(is_valid() & has_both_cells())
        .groupBy(*pickup_keys, F.unhex(F.sha2("payload", 256)).alias("digest"))
        .agg(F.min("record_id").alias("record_id"))
        .drop("digest"),
        "distinct-trips",
    )
    pickup_counts = distinct_trips.groupBy(*pickup_keys).agg(
        F.count("*").alias("trips")
    )
    blocks = assign_time_blocks(
        pickup_counts,
        "pickup_epoch",
        _POOLING_BLOCK_MS,
        POOLING_WINDOW_MS,
        POOLING_WINDOW_MS,
    )
    pickup_time = F.col("pickup_epoch")
    # Order by a double: valid timestamps stay exact and ranges around corrupt ones cannot overflow.
    route_window = Window.partitionBy(*ROUTE, "block").orderBy(
        pickup_time.cast("double")
    )

    def count_trips_up_to(offset_ms: int) -> Column:
        return F.zeroifnull(
            F.sum("trips").over(
                route_window.rangeBetween(Window.unboundedPreceding, offset_ms)
            )
        )

    closest_gap = F.least(
        F.when(F.col("trips") > 1, 0),
        pickup_time - F.lag(pickup_time).over(route_window),
        F.lead(pickup_time).over(route_window) - pickup_time,
    )
    num_partners = (
        count_trips_up_to(POOLING_WINDOW_MS)
        - count_trips_up_to(-POOLING_WINDOW_MS - 1)
        - 1
    )
    poolable = blocks.withColumns(
        {"partners": num_partners, "closest_gap_ms": closest_gap}
    ).filter("is_own AND partners > 0")
    return distinct_trips.join(poolable, pickup_keys).select(
        "record_id", *ROUTE, "partners", "closest_gap_ms"
    )
