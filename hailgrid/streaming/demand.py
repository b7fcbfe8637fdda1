"""Demand streams over longer windows: sliding five-minute counts and approximate hourly surge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MINUTE, bucket_start
from hailgrid.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    merged_sketch,
)
from hailgrid.plans import supply
from hailgrid.sinks.tables import merge_per_column
from hailgrid.sources import events
from hailgrid.sources.topics import BOOKINGS, SURGE
from hailgrid.streaming.jobs import TableJob
from hailgrid.workspace import cached

WINDOW_MS = 5 * MINUTE
SLIDE_MS = MINUTE


class SlidingDemandStream(TableJob):
    """Counts records and distinct requests per cell in five-minute windows sliding every minute.

    Distinct counts are exact: each batch is deduplicated against the booking IDs stored per window.
    """

    topics = (BOOKINGS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = self.append_table(
            "seen", "start_ts bigint, geohash string, booking_id string", "start_ts"
        )
        schema = "start_ts bigint, geohash string, records bigint, num_requests bigint"
        self.table = self.keyed_table(
            "table", schema, ["start_ts", "geohash"], F.sum, "start_ts"
        )

    def source(self, records: DataFrame) -> DataFrame:
        requests = supply.requests(events.bookings(records))
        minute_ts = bucket_start("record_ts", SLIDE_MS)
        window_starts = F.sequence(
            minute_ts - (WINDOW_MS - SLIDE_MS), minute_ts, F.lit(SLIDE_MS)
        )
        return requests.select(
            F.explode(window_starts).alias("start_ts"), "geohash", "booking_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        keys = self.table.keys
        with cached(batch.groupBy(*keys, "booking_id").count()) as id_counts:
            self._seen.append_unseen(id_counts, batch_id)
            record_counts = id_counts.selectExpr(
                *keys, "count AS records", "0L AS num_requests"
            )
            new_requests = self._seen.read_last_load().selectExpr(*keys, "0L", "1L")
            self.table.upsert(
                self.table.reduce(record_counts.union(new_requests)), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "start_ts",
            f"start_ts + {WINDOW_MS} AS end_ts",
            "geohash",
            "records",
            "num_requests",
        )


class ApproximateSurgeStream(TableJob):
    """Estimates distinct requests and drivers per hour and cell with two bounded-size sketches."""

    topics = (SURGE,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_ts bigint, geohash string, records bigint, requests binary, drivers binary"
        merge = merge_per_column({"requests": merged_sketch, "drivers": merged_sketch})
        self.table = self.keyed_table(
            "table", schema, ["hour_ts", "geohash"], merge, "hour_ts"
        )

    def source(self, records: DataFrame) -> DataFrame:
        return events.surge_pairs(records).select(
            bucket_start("record_ts", HOUR).alias("hour_ts"),
            "geohash",
            "booking_id",
            "driver_id",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy(*self.table.keys).agg(
            F.count("*").alias("records"),
            distinct_sketch("booking_id").alias("requests"),
            distinct_sketch("driver_id").alias("drivers"),
        )
        self.table.upsert(sketches, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *self.table.keys,
            "records",
            estimate_distinct_count("requests").alias("approx_requests"),
            estimate_distinct_count("drivers").alias("approx_drivers"),
        )
