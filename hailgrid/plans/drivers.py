"""Driver reports built from location pings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MICROS_PER_MS, SECOND, bucket_start, utc_date
from hailgrid.functions.columns import hash_to_unit_interval
from hailgrid.functions.geo import (
    METRES_PER_MILE,
    distance_m,
    geohash,
    is_valid_position,
    coordinate_columns,
)
from hailgrid.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    merged_sketch,
)
from hailgrid.operators.ordered import last_before, ordered_scan, sum_before
from hailgrid.sinks.parquet import read_with_schema_of, replace_partitions

# Values of the driver_available column.
FREE, BUSY = 1, 0

# A driver's state between two pings is unknown if the gap is longer than this.
MAX_PING_GAP_MS = 120 * SECOND
MIN_STEP_MS = SECOND
MAX_SPEED_M_PER_S = 60
# Moves up to this distance may be GPS noise, so they never count as jumps, regardless of speed.
MIN_JUMP_M = 1000
REACH_WINDOW_DAYS = 7


def is_free() -> Column:
    return F.col("driver_available") == FREE


def is_busy() -> Column:
    return F.col("driver_available") == BUSY


def is_tracked() -> Column:
    """Check that a ping has a valid position, a driver ID and a timestamp."""
    return is_valid_position() & F.expr(
        "driver_id IS NOT NULL AND driver_last_ping IS NOT NULL"
    )


def sample_by_driver(pings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all pings of the drivers whose ID hashes to a value above `threshold`."""
    sampled = pings.withColumn("draw", hash_to_unit_interval("driver_id")).filter(
        F.col("draw") > threshold
    )
    return sampled.select("record_id", "driver_id", "record_ts", "draw")


def compute_availability(pings: DataFrame) -> DataFrame:
    """Count free, busy and unknown pings and distinct free drivers per hour and cell."""
    free_count = F.count_if(is_free())
    busy_count = F.count_if(is_busy())
    return pings.groupBy(
        bucket_start("record_ts", HOUR).alias("hour_ts"), "geohash"
    ).agg(
        free_count.alias("free_pings"),
        busy_count.alias("busy_pings"),
        (F.count("*") - free_count - busy_count).alias("unknown_pings"),
        F.count_distinct(F.when(is_free(), F.col("driver_id"))).alias("free_drivers"),
        F.try_divide(free_count, free_count + busy_count).alias("free_share"),
    )


def compute_ping_steps(pings: DataFrame) -> DataFrame:
    """Return each tracked ping with the driver's `previous` ping, `distance_m` and `elapsed_ms`.

    All three columns are null for a driver's first ping.
    """
    fields = (
        "record_id",
        "driver_last_ping",
        "driver_available",
        "latitude",
        "longitude",
    )
    tracked = pings.filter(is_tracked()).select(
        "driver_id", F.struct(*fields).alias("ping")
    )
    order_by = ["ping.driver_last_ping", "ping.record_id"]
    distance = distance_m(*coordinate_columns("previous"), *coordinate_columns("ping"))
    elapsed = F.try_subtract("ping.driver_last_ping", "previous.driver_last_ping")
    return ordered_scan(
        tracked, ["driver_id"], order_by, previous=last_before("ping")
    ).select(
        "driver_id",
        "ping.*",
        "previous",
        distance.alias("distance_m"),
        elapsed.alias("elapsed_ms"),
    )


def _is_jump() -> Column:
    """Check whether a step implies an impossible speed and is too long to be GPS noise."""
    max_distance = F.col("elapsed_ms") / SECOND * MAX_SPEED_M_PER_S
    return (F.col("distance_m") > max_distance) & (F.col("distance_m") > MIN_JUMP_M)


def speed_by_cell(pings: DataFrame) -> DataFrame:
    """Compute traffic speed per hour and cell from the plausible steps of busy drivers."""
    seconds = F.col("elapsed_ms") / SECOND
    valid_steps = compute_ping_steps(pings).filter(
        is_busy()
        & (F.col("previous.driver_available") == BUSY)
        & F.col("elapsed_ms").between(MIN_STEP_MS, MAX_PING_GAP_MS)
        & (F.col("distance_m") <= seconds * MAX_SPEED_M_PER_S)
    )
    mph_per_m_per_s = HOUR / SECOND / METRES_PER_MILE
    return (
        valid_steps.groupBy(
            bucket_start("driver_last_ping", HOUR).alias("hour_ts"),
            geohash("latitude", "longitude").alias("geohash"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.sum("distance_m").alias("metres"),
            (F.sum("elapsed_ms") / SECOND).alias("seconds"),
        )
        .withColumn("speed_mph", F.col("metres") / F.col("seconds") * mph_per_m_per_s)
    )


def find_position_jumps(pings: DataFrame) -> DataFrame:
    """Find impossibly fast steps, which indicate bad GPS fixes, spoofing or a shared driver ID."""
    return (
        compute_ping_steps(pings)
        .filter(_is_jump())
        .selectExpr(
            "record_id",
            "driver_id",
            "previous.record_id AS previous_record_id",
            "distance_m",
            "elapsed_ms",
        )
    )


def sessionise_hires(pings: DataFrame) -> DataFrame:
    """Group each driver's consecutive busy pings into hires with a start, end and distance.

    Hires are numbered from 1. A non-busy ping, a gap of over two minutes or a position jump
    ends a hire.
    """
    continues_hire = (
        (F.col("previous.driver_available") == BUSY)
        & (F.col("elapsed_ms") <= MAX_PING_GAP_MS)
        & ~_is_jump()
    )
    order_by = ["driver_last_ping", "record_id"]
    busy_steps = compute_ping_steps(pings).filter(is_busy())
    flagged_steps = busy_steps.select(
        "driver_id",
        *order_by,
        geohash("latitude", "longitude").alias("geohash"),
        F.when(continues_hire, F.col("distance_m")).otherwise(0.0).alias("metres"),
        F.when(continues_hire, 0).otherwise(1).alias("opens"),
    )
    return (
        ordered_scan(flagged_steps, ["driver_id"], order_by, opened=sum_before("opens"))
        .groupBy("driver_id", (F.col("opened") + F.col("opens")).alias("hire_number"))
        .agg(
            F.min("driver_last_ping").alias("start_ts"),
            F.max("driver_last_ping").alias("end_ts"),
            F.min_by("geohash", F.struct(*order_by)).alias("start_geohash"),
            F.max_by("geohash", F.struct(*order_by)).alias("end_geohash"),
            F.count("*").alias("pings"),
            F.sum("metres").alias("metres"),
        )
    )


def compute_utilisation(pings: DataFrame) -> DataFrame:
    """Compute free time, busy time and hire count per driver and day.

    A ping's state applies until the next ping, unless the gap exceeds `MAX_PING_GAP_MS`.
    """
    states = pings.filter(
        F.col("driver_id").isNotNull() & (is_free() | is_busy())
    ).select(
        "driver_id",
        "record_id",
        F.struct("record_us", is_busy().alias("busy")).alias("ping"),
    )
    newest_first = [F.desc("ping.record_us"), F.desc("record_id")]
    with_next_ping = ordered_scan(
        states, ["driver_id"], newest_first, next=last_before("ping")
    )
    start, end = (
        F.floor(F.col(f"{ping}.record_us") / MICROS_PER_MS) for ping in ("ping", "next")
    )
    within_max_gap = (
        F.col("next.record_us") - F.col("ping.record_us")
        <= MAX_PING_GAP_MS * MICROS_PER_MS
    )
    busy = F.col("ping.busy")
    free_ms, busy_ms = (
        F.sum(F.when(within_max_gap & state, end - start).otherwise(0))
        for state in (~busy, busy)
    )
    return with_next_ping.groupBy("driver_id", utc_date(start).alias("record_day")).agg(
        F.count("*").alias("pings"),
        free_ms.alias("free_ms"),
        busy_ms.alias("busy_ms"),
        F.count_if(within_max_gap & ~busy & F.col("next.busy")).alias("hires"),
        F.try_divide(busy_ms, free_ms + busy_ms).alias("utilisation"),
    )


def write_daily_reach_sketches(pings: DataFrame, path: str) -> DataFrame:
    """Write a bounded-size sketch of distinct drivers per cell and day.

    Day partitions are overwritten, so `pings` must cover complete days. Returns all stored
    summaries, including those for other days.
    """
    summaries = (
        pings.filter(is_valid_position() & F.col("driver_id").isNotNull())
        .groupBy("geohash", utc_date("record_ts").alias("record_day"))
        .agg(F.count("*").alias("pings"), distinct_sketch("driver_id").alias("drivers"))
    )
    replace_partitions(summaries, path, "record_day")
    return read_with_schema_of(summaries, path)


def estimate_rolling_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct drivers per cell for each day and its trailing seven-day window."""
    week_window = (
        Window.partitionBy("geohash")
        .orderBy(F.unix_date("record_day"))
        .rangeBetween(1 - REACH_WINDOW_DAYS, 0)
    )
    return summaries.select(
        "geohash",
        "record_day",
        "pings",
        estimate_distinct_count("drivers").alias("day_drivers"),
        estimate_distinct_count(merged_sketch("drivers").over(week_window)).alias(
            "week_drivers"
        ),
    )
