"""The congestion index: partial aggregates appended per batch and compacted later.

The index is partitioned by `report_day`, the UTC day on which a row's bucket starts. Each delivery
adds a subdirectory to the partitions it affects, and compaction overwrites a partition with its
aggregated rows. Concurrent writers are not supported.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, SECOND, bucket_end, utc_date
from hailgrid.operators.lookups import exclude_stored_keys
from hailgrid.plans import congestion
from hailgrid.plans.loads import batch_ts
from hailgrid.sinks.parquet import copy_partitions, replace_partitions, write_table
from hailgrid.sinks.tables import AppendTable
from hailgrid.sources import events
from hailgrid.workspace import SharedPath, cached, recovery_folder

# `batch_ts` and `delivery` are null on compacted rows.
_SCHEMA = (
    "batch_ts bigint, delivery bigint, bucket_seconds int, reporting_ts bigint,"
    " dropoff_geohash string, partial_rows bigint, total_distance double, total_duration double"
)
_SUM_COLUMNS = ("partial_rows", "total_distance", "total_duration")
_FINE_SECONDS = congestion.BUCKET_MS // SECOND
_COARSE_SECONDS = HOUR // SECOND
# Marks compacted partitions that are fully staged but have not yet replaced the stored ones.
_PENDING_DIR = "_pending"


class CongestionIndex:
    """Partial distance and duration totals of valid trips; sum a bucket's rows for full totals."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._days = self._root / "days"
        # Compaction drops `batch_ts`, so ingested batches are tracked in a separate table.
        self._batches = AppendTable(
            spark, f"{path}/batches", "batch_ts bigint", "batch_ts"
        )

    def append(self, trip_records: DataFrame, delivery: int) -> None:
        """Append complete 30-second batches under one delivery ID, skipping any already ingested."""
        self._finish_compaction()
        if not self._batches.missing_loads([delivery]):
            return
        with cached(
            congestion.compute_totals(events.trips(trip_records), within=[batch_ts()])
        ) as partials:
            batches = partials.select("batch_ts").distinct()
            new_batches = exclude_stored_keys(
                batches, self._batches.read(), ["batch_ts"], "batch_ts"
            )
            new_rows = partials.join(new_batches, "batch_ts", "left_semi").selectExpr(
                "*",
                f"{_FINE_SECONDS} AS bucket_seconds",
                "1L AS partial_rows",
                f"{delivery}L AS delivery",
                f"{delivery}L AS added_by",
            )
            replace_partitions(
                _add_report_day(new_rows), str(self._days), "report_day", "added_by"
            )
            self._batches.append(new_batches, delivery)

    def read(self) -> DataFrame:
        """Return all rows with their `report_day`.

        Partitions fully staged by an interrupted compaction take precedence over stored ones.
        """
        partitions = {
            _basename(folder): folder for folder in self._days.matching("report_day=*")
        }
        for staging_dir in self._pending():
            partitions |= {
                _basename(folder): folder
                for folder in staging_dir.matching("report_day=*")
            }
        return self._scan(list(partitions.values()))

    def compact(self, last_old_day: date) -> None:
        """Compact to one row per bucket and cell, rolling days through `last_old_day` up to hours.

        Only partitions that need compaction are rewritten. The output is staged first, so an
        interrupted compaction loses no data and is completed by the next write.
        """
        self._finish_compaction()
        is_old = F.col("report_day") <= last_old_day
        needs_rollup = is_old & (F.col("bucket_seconds") == _FINE_SECONDS)
        uncompacted = self.read().filter(F.col("delivery").isNotNull() | needs_rollup)
        deliveries_by_day = dict(
            uncompacted.groupBy("report_day").agg(F.collect_set("delivery")).collect()
        )
        if not deliveries_by_day:
            return
        # Exclude partially written deliveries, as they will be rewritten in full on retry.
        uncommitted = self._batches.missing_loads(
            set().union(*deliveries_by_day.values())
        )
        rows = self._scan(
            [f"{self._days}/report_day={day}" for day in deliveries_by_day]
        )
        rows = rows.filter(
            F.col("delivery").isNull() | ~F.col("delivery").isin(uncommitted)
        )
        bucket_seconds = F.when(is_old, _COARSE_SECONDS).otherwise(
            F.col("bucket_seconds")
        )
        hour_end = F.when(is_old, bucket_end(F.col("reporting_ts") - 1, HOUR))
        compacted = rows.groupBy(
            "report_day",
            bucket_seconds.alias("bucket_seconds"),
            F.coalesce(hour_end, "reporting_ts").alias("reporting_ts"),
            "dropoff_geohash",
        ).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        with recovery_folder(self._root, "folded") as staging_dir:
            write_table(compacted, str(staging_dir), "report_day")
            (staging_dir / _PENDING_DIR).touch()
            self._finish_compaction()

    def _finish_compaction(self) -> None:
        for staging_dir in self._pending():
            compacted = self._scan(staging_dir.matching("report_day=*"))
            copy_partitions(compacted, str(self._days), "report_day")
            (staging_dir / _PENDING_DIR).move_to(staging_dir / "_done")

    def _pending(self) -> list[SharedPath]:
        markers = self._root.matching(f"folded-*/{_PENDING_DIR}")
        return [
            SharedPath(self._spark, marker.removesuffix(_PENDING_DIR))
            for marker in markers
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(_SCHEMA).option("recursiveFileLookup", True)
        return _add_report_day(reader.parquet(*folders))


def _add_report_day(df: DataFrame) -> DataFrame:
    return df.withColumn("report_day", utc_date(F.col("reporting_ts") - 1))


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
