"""Range join of bookings to the pings in the same cell in the preceding five seconds, inclusive.

Time is bucketed into 5-second slots, so a booking can only match pings in its own slot or the
previous one. Only `join_bookings_to_pings` builds the pairs, because they are its output. Existence
checks use the minimum and maximum timestamps per slot instead, which keeps them linear however
skewed a cell is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import MICROS_PER_MS, SECOND, bucket_number
from hailgrid.functions.geo import coordinates_in_range
from hailgrid.plans import surge
from hailgrid.session import shuffle_partitions
from hailgrid.sources import events
from hailgrid.workspace import broadcast_if_small

SLOT_US = 5 * SECOND * MICROS_PER_MS
BOOKINGS_AND_PINGS_SCHEMA = (
    "is_booking boolean, record_id bigint, record_us bigint, geohash string, id string"
)

_SLOT_KEY = ["geohash", "slot"]


def union_bookings_and_pings(bookings: DataFrame, pings: DataFrame) -> DataFrame:
    """Union all bookings with the pings that have a cell to build this module's `records` input.

    Busy drivers, null ids and (0, 0) positions are not filtered out and can still match.
    """
    common_columns = ("true AS is_new", "record_id", "record_us", "geohash")
    pings_with_cell = pings.filter(coordinates_in_range("latitude", "longitude"))
    return bookings.selectExpr(
        "true AS is_booking", *common_columns, "booking_id AS id"
    ).union(pings_with_cell.selectExpr("false", *common_columns, "driver_id"))


def _assign_slots(records: DataFrame) -> DataFrame:
    """Assign each booking to its `slot`, and each ping to both its own slot and the next."""
    slot = bucket_number("record_us", SLOT_US)
    slots = F.when(F.col("is_booking"), F.array(slot)).otherwise(
        F.array(slot, slot + 1)
    )
    return records.withColumn("slot", F.explode(slots))


def find_skewed_slots(records: DataFrame, rows_per_salt: int = 1000) -> DataFrame:
    """Return the slots with too many pairs for one task, and each side's number of salt buckets.

    Each combination of a booking bucket and a ping bucket is a tile, which holds at most about
    `rows_per_salt ** 2` pairs.
    """
    is_booking = F.col("is_booking")
    return (
        _assign_slots(records)
        .groupBy(*_SLOT_KEY)
        .agg(
            F.ceil(F.count_if(is_booking) / rows_per_salt).alias("booking_parts"),
            F.ceil(F.count_if(~is_booking) / rows_per_salt).alias("ping_parts"),
        )
        .filter("booking_parts * ping_parts > 1")
    )


def join_bookings_to_pings(records: DataFrame, skewed_slots: DataFrame) -> DataFrame:
    """Return one row per matching booking and ping record where at least one of them `is_new`.

    The slot is part of the join key, which splits a hot cell by time. Hot slots are also salted
    using `skewed_slots`, a materialized or cached result of `find_skewed_slots`.
    """
    slotted = _assign_slots(records)
    join_keys = _SLOT_KEY
    if not skewed_slots.isEmpty():
        slotted = _salt_skewed_slots(slotted, skewed_slots)
        join_keys = [*_SLOT_KEY, "tile"]
        # Spark sizes tasks by their input, so it would otherwise put many tiles into one task.
        slotted = slotted.repartition(
            shuffle_partitions(records.sparkSession), *join_keys
        )
    bookings = slotted.filter("is_booking")
    pings = slotted.filter("NOT is_booking")
    return (
        bookings.alias("booking")
        .join(pings.alias("ping"), join_keys)
        .filter(f"booking.record_us - ping.record_us BETWEEN 0 AND {SLOT_US}")
        .filter("booking.is_new OR ping.is_new")
        .select(
            F.col("booking.record_id").alias("booking_record_id"),
            F.col("ping.record_id").alias("ping_record_id"),
            "geohash",
            F.col("booking.id").alias("booking_id"),
            F.col("ping.id").alias("driver_id"),
            bucket_number("booking.record_us", MICROS_PER_MS).alias("booking_ts"),
            bucket_number("ping.record_us", MICROS_PER_MS).alias("ping_ts"),
        )
    )


def _salt_skewed_slots(slotted: DataFrame, skewed_slots: DataFrame) -> DataFrame:
    """Hash each record to a salt bucket and replicate it for every bucket of the other side."""
    tiles = F.expr(
        """
        CASE WHEN ping_parts IS NULL THEN array(0L)
             WHEN is_booking THEN transform(sequence(0, ping_parts - 1),
                 other -> pmod(xxhash64(record_id), booking_parts) * ping_parts + other)
             ELSE transform(sequence(0, booking_parts - 1),
                 other -> other * ping_parts + pmod(xxhash64(record_id), ping_parts)) END"""
    )
    return slotted.join(broadcast_if_small(skewed_slots), _SLOT_KEY, "left").withColumn(
        "tile", F.explode(tiles)
    )


def to_surge_records(pairs: DataFrame) -> DataFrame:
    """Convert `join_bookings_to_pings` output to surge topic records with the booking timestamp."""
    fields = (
        F.col(column).alias(field) for field, column in events.SURGE_COLUMNS.items()
    )
    # Interleave ids across partitions, which leaves few gaps and needs no shuffle.
    num_partitions = shuffle_partitions(pairs.sparkSession)
    record_id = (
        F.monotonically_increasing_id() % 2**33 * num_partitions
        + F.spark_partition_id()
    )
    return pairs.coalesce(num_partitions).select(
        record_id.alias("record_id"),
        F.timestamp_millis("booking_ts").alias("record_time"),
        F.current_timestamp().alias("arrival_time"),
        F.col("geohash").alias("record_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"),
    )


def find_unpaired_bookings(records: DataFrame) -> DataFrame:
    """Return the bookings with no matching ping, including those without a cell."""
    with_bounds = _add_match_bounds(records)
    ping_bounds = (
        with_bounds.filter("NOT is_booking")
        .groupBy(*_SLOT_KEY)
        .agg(*_match_bound_aggregates())
        .alias("cover")
    )
    has_match = F.expr(
        f"{_slot_join_condition('ask', 'cover')} AND {_time_overlap_condition('ask', 'cover')}"
    )
    return (
        with_bounds.filter("is_booking")
        .alias("ask")
        .join(ping_bounds, has_match, "left_anti")
        .select(
            "record_id",
            F.col("id").alias("booking_id"),
            "geohash",
            bucket_number("record_us", MICROS_PER_MS).alias("booking_ts"),
        )
    )


def surge_counts(records: DataFrame) -> DataFrame:
    """Count distinct matched requests and drivers per cell and 10-second booking time bucket."""
    with_bounds = _add_match_bounds(records.filter("geohash IS NOT NULL")).selectExpr(
        "*",
        "IF(is_booking, id, NULL) AS booking_id",
        "IF(is_booking, NULL, id) AS driver_id",
    )
    slot_bounds = (
        with_bounds.groupBy(*_SLOT_KEY).agg(*_match_bound_aggregates()).alias("whole")
    )
    has_match = F.expr(
        f"{_slot_join_condition('one', 'whole')} AND ({_time_overlap_condition('one', 'whole')} OR {_time_overlap_condition('whole', 'one')})"
    )
    return (
        with_bounds.alias("one")
        .join(
            slot_bounds.filter(_time_overlap_condition("whole", "whole")),
            has_match,
            "left_semi",
        )
        .groupBy(
            surge.reporting_ts(F.col("slot") * (SLOT_US // MICROS_PER_MS)), "geohash"
        )
        .agg(*surge.demand_and_supply_aggregates())
    )


def _add_match_bounds(records: DataFrame) -> DataFrame:
    """Assign slots and add the time bounds within which each record can match.

    For a booking, `first_ask` and `last_ask` both equal its timestamp. A ping matches bookings
    from `covers_from` onwards in its own slot, and up to `covers_until` in the next.
    """
    is_own_slot = f"record_us >= slot * {SLOT_US}"
    return _assign_slots(records).selectExpr(
        "*",
        "IF(is_booking, record_us, NULL) AS first_ask",
        "IF(is_booking, record_us, NULL) AS last_ask",
        f"IF(NOT is_booking AND {is_own_slot}, record_us, NULL) AS covers_from",
        f"IF({is_own_slot}, NULL, record_us + {SLOT_US}) AS covers_until",
    )


def _match_bound_aggregates() -> list[Column]:
    """Return min/max aggregates of a slot's match bounds, which suffice for existence checks."""
    return [
        F.min("first_ask").alias("first_ask"),
        F.max("last_ask").alias("last_ask"),
        F.min("covers_from").alias("covers_from"),
        F.max("covers_until").alias("covers_until"),
    ]


def _slot_join_condition(left: str, right: str) -> str:
    """Compare the slot key as a struct, which forces both sides to shuffle for the join.

    Spark's skew join optimization cannot split a hot key if a side reuses an aggregate's shuffle.
    """
    return (
        f"struct({left}.geohash, {left}.slot) = struct({right}.geohash, {right}.slot)"
    )


def _time_overlap_condition(booking: str, ping: str) -> str:
    return f"({booking}.last_ask >= {ping}.covers_from OR {booking}.first_ask <= {ping}.covers_until)"
