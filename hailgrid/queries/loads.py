"""Scheduled batch loads into persisted tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import utc_date
from hailgrid.plans import congestion, loads, overview
from hailgrid.plans.index import CongestionIndex
from hailgrid.sources.tables import TableReader
from hailgrid.sources.topics import SURGE, TRIPS
from hailgrid.workspace import resolve_output_folder, compute_scalar_aggregate

HOURLY_ROLLUP_AGE = timedelta(days=7)

_TOTAL_COLUMNS = ("total_distance", "total_duration")


def _split_backlog_and_latest_load(records: DataFrame) -> list[list[int]]:
    """Split daily load IDs into two batches for a new table: the backlog, then the latest day."""
    load_ids = loads.list_load_ids(records)
    return [load_ids[:-1], load_ids[-1:]]


def congestion_index_append(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Build the append-only congestion index, with partial totals for each 30-second batch."""
    index = CongestionIndex(spark, resolve_output_folder(spark, keep, "index"))
    index.append(TableReader(spark, data_dir).records(TRIPS), delivery=0)
    return index.read().select(
        "batch_ts", "reporting_ts", "dropoff_geohash", *_TOTAL_COLUMNS
    )


def congestion_index_compaction(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Compact the congestion index to one row per bucket, with hourly rollups after a week."""
    records = TableReader(spark, data_dir).records(TRIPS)
    index = CongestionIndex(spark, resolve_output_folder(spark, keep, "index"))
    index.append(records, delivery=0)
    if latest_arrival_date := compute_scalar_aggregate(
        records, F.max(utc_date(F.unix_millis("arrival_time")))
    ):
        index.compact(last_old_day=latest_arrival_date - HOURLY_ROLLUP_AGE)
    key_columns = ("report_day", "bucket_seconds", "reporting_ts", "dropoff_geohash")
    return index.read().select(*key_columns, "partial_rows", *_TOTAL_COLUMNS)


def surge_table_upsert(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Upsert daily loads into the surge table, keeping the latest 30-second batch per key."""
    tables = TableReader(spark, data_dir)
    target_table = loads.latest_surge_table(
        spark, resolve_output_folder(spark, keep, "table")
    )
    for load_ids in _split_backlog_and_latest_load(tables.records(SURGE)):
        loads.upsert_surge_loads(target_table, tables.broker, load_ids)
    return target_table.read()


def congestion_incremental_merge(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Merge daily loads into hourly congestion so that late-arriving trips update stored totals."""
    tables = TableReader(spark, data_dir)
    target_table = loads.hourly_congestion_table(
        spark, resolve_output_folder(spark, keep, "table")
    )
    for load_ids in _split_backlog_and_latest_load(tables.records(TRIPS)):
        loads.merge_congestion_loads(target_table, tables.broker, load_ids)
    return target_table.read()


def surge_sink_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surge keys for which per-batch writes produce incorrect distinct counts."""
    return loads.reconcile_surge_stores(TableReader(spark, data_dir).surge_pairs())


def congestion_backfill(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Backfill the congestion table for the dates covered by the trip export."""
    history = TableReader(spark, data_dir).trip_history()
    return congestion.backfill(history, resolve_output_folder(spark, keep, "table"))


def cell_dashboard(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write the serving table of congestion, surge and weather per minute and cell."""
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_folder(spark, keep, "table")
    return overview.write_cell_dashboard(
        tables.trips(), tables.surge_pairs(), tables.weather_readings(), output_dir
    )
