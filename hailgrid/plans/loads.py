"""Scheduled incremental loads from topic logs into tables, and reconciliation of per-batch writes.

A *batch* contains all records that arrived in the same 30-second window, like a streaming
micro-batch. A *load* contains all records that arrived on the same UTC day, and its ID is the
number of days since the epoch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, SECOND, bucket_end, bucket_start, utc_date
from hailgrid.functions.trips import is_valid, traffic_totals
from hailgrid.plans import surge
from hailgrid.sinks.tables import KeyedTable, latest_by, merge_per_column
from hailgrid.sources import events
from hailgrid.sources.brokers import FolderBroker
from hailgrid.sources.topics import SURGE, TRIPS, Topic, arrival_day
from hailgrid.workspace import materialize

BATCH_MS = 30 * SECOND

_SURGE_KEY = ["reporting_ts", "geohash"]


def batch_ts() -> Column:
    return bucket_end("arrival_ts", BATCH_MS).alias("batch_ts")


def list_load_ids(records: DataFrame) -> list[int]:
    """Return the records' distinct load IDs in ascending order, at most one per day."""
    return sorted(
        load_id for (load_id,) in records.select(arrival_day()).distinct().collect()
    )


def latest_surge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the surge table that keeps only the latest batch's counts for each key."""
    schema = (
        "reporting_ts bigint, geohash string, num_requests bigint, num_drivers bigint,"
        " batch_ts bigint"
    )
    keys = ["reporting_ts", "geohash"]
    return KeyedTable(spark, path, schema, keys, latest_by("batch_ts"), "reporting_ts")


def upsert_surge_loads(
    table: KeyedTable, broker: FolderBroker, loads: Sequence[int]
) -> None:
    """Upsert the given loads, skipping any already applied. Each load must be complete."""

    def aggregate_by_batch(records: DataFrame) -> DataFrame:
        batches = events.surge_pairs(records).groupBy(
            surge.reporting_ts(), "geohash", batch_ts()
        )
        return batches.agg(*surge.demand_and_supply_aggregates())

    _apply_new_loads(table, broker, SURGE, loads, aggregate_by_batch)


def hourly_congestion_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly trip totals per dropoff cell, accumulated across loads."""
    schema = (
        "hour_ts bigint, dropoff_geohash string, trips bigint, total_distance double,"
        " total_duration double, loads bigint, last_load date"
    )
    keys = ["hour_ts", "dropoff_geohash"]
    return KeyedTable(
        spark, path, schema, keys, merge_per_column({"last_load": F.max}), "hour_ts"
    )


def merge_congestion_loads(
    table: KeyedTable, broker: FolderBroker, loads: Sequence[int]
) -> None:
    """Merge the given loads, skipping any already applied. Each load must be complete."""

    def aggregate_by_load(records: DataFrame) -> DataFrame:
        return (
            events.trips(records)
            .filter(is_valid())
            .groupBy(
                bucket_start("record_ts", HOUR).alias("hour_ts"),
                "dropoff_geohash",
                utc_date("arrival_ts").alias("last_load"),
            )
            .agg(
                F.count("*").alias("trips"), *traffic_totals(), F.lit(1).alias("loads")
            )
        )

    _apply_new_loads(table, broker, TRIPS, loads, aggregate_by_load)


def _apply_new_loads(
    table: KeyedTable,
    broker: FolderBroker,
    topic: Topic,
    loads: Sequence[int],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    if new_loads := table.missing_loads(sorted(set(loads))):
        table.upsert(
            table.reduce(aggregate(broker.read(topic.name, new_loads))), *new_loads
        )


def reconcile_surge_stores(pairs: DataFrame, crowd_size: int = 10_000) -> DataFrame:
    """Find surge keys whose distinct counts are wrong when each batch is aggregated separately.

    Summing the batches, as an append-only index does, double-counts some IDs. Keeping only the
    latest batch, as an overwritten table does, misses some.

    `crowd_size` is the skew threshold: a key with more pairs is a hot key, and its IDs are
    distributed across all tasks. Any other key is counted within a single task. The threshold
    affects only the execution strategy, not the result.
    """
    pairs = pairs.select(
        surge.reporting_ts(), "geohash", batch_ts(), "booking_id", "driver_id"
    )
    pairs = materialize(pairs, "pairs")
    # The hash is a compact, non-null join key. A collision only sends a normal key to the skew path.
    key_hash = F.hash(*_SURGE_KEY)
    key_counts = pairs.groupBy(key_hash.alias("key_hash")).count()
    hot_keys = materialize(
        key_counts.filter(F.col("count") > crowd_size).drop("count"), "crowds"
    )
    if hot_keys.isEmpty():
        return _reconcile_within_tasks(pairs)
    is_hot_key = key_hash == F.col("key_hash")
    unskewed_result = _reconcile_within_tasks(
        pairs.join(hot_keys, is_hot_key, "left_anti")
    )
    return unskewed_result.union(
        _find_count_mismatches(
            pairs.join(hot_keys, is_hot_key, "left_semi"), small_groups=False
        )
    )


def _reconcile_within_tasks(pairs: DataFrame) -> DataFrame:
    """Reconcile with a single shuffle by key. Only keys spanning multiple batches can mismatch."""
    key_window = Window.partitionBy(*_SURGE_KEY)
    spans_batches = F.min("batch_ts").over(key_window) < F.max("batch_ts").over(
        key_window
    )
    return _find_count_mismatches(
        pairs.withColumn("is_split", spans_batches).filter("is_split"),
        small_groups=True,
    )


def _find_count_mismatches(pairs: DataFrame, small_groups: bool) -> DataFrame:
    # Duplicate each pair with a null `batch_ts` to compute the true counts in the same pass.
    batch_counts = (
        pairs.withColumn("batch_ts", F.explode(F.array("batch_ts", F.lit(None))))
        .groupBy(*_SURGE_KEY, "batch_ts")
        .agg(*surge.demand_and_supply_aggregates(small_groups))
    )
    # A window needs one sort here, whereas an aggregation would add two hash tables to the task.
    key_window = Window.partitionBy(*_SURGE_KEY)
    sql_templates = {
        "true": "max(IF(batch_ts IS NULL, {}, NULL))",
        "index": "sum(IF(batch_ts IS NULL, NULL, {}))",
        "table": "max_by({}, batch_ts)",
    }
    num_batches = F.count("batch_ts").over(key_window).alias("batches")
    count_columns = (
        F.expr(template.format(f"num_{metric}"))
        .over(key_window)
        .alias(f"{store}_{metric}")
        for store, template in sql_templates.items()
        for metric in ("requests", "drivers")
    )
    return (
        batch_counts.select(*_SURGE_KEY, "batch_ts", num_batches, *count_columns)
        .filter("batch_ts IS NULL")
        .drop("batch_ts")
        .filter("table_requests < index_requests OR table_drivers < index_drivers")
    )
