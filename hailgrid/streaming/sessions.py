"""Sessionization of driver pings by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import (
    DAY,
    MICROS_PER_MS,
    MINUTE,
    bucket_number,
    bucket_start,
)
from hailgrid.operators.intervals import merge_spans
from hailgrid.plans.drivers import is_free
from hailgrid.sinks.tables import merge_per_column
from hailgrid.sources import events
from hailgrid.sources.topics import PINGS
from hailgrid.streaming.jobs import TableJob

# A session ends only when the gap between pings is strictly greater than this.
SESSION_GAP_MS = 5 * MINUTE


class DriverSessionStream(TableJob):
    """Builds driver sessions that arbitrarily late pings can still extend or merge.

    Pings within a five-minute slot always belong to the same session, so the table stores one
    span per driver and slot. That is at most 288 rows a day, even for an ID shared by a whole
    fleet, and a late ping upserts a single row. Spans are merged into sessions on read.
    """

    topics = (PINGS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "driver_id string, slot_ts bigint, span_start bigint, span_end bigint,"
            " pings bigint, free_pings bigint"
        )
        merge = merge_per_column({"span_start": F.min, "span_end": F.max})
        self.spans = self.keyed_table(
            "spans", schema, ["driver_id", "slot_ts"], merge, "slot_ts"
        )

    def source(self, records: DataFrame) -> DataFrame:
        pings = events.pings(records)
        return pings.filter(F.col("driver_id").isNotNull()).select(
            "driver_id",
            bucket_start("record_ts", SESSION_GAP_MS).alias("slot_ts"),
            F.col("record_us").alias("span_start"),
            F.col("record_us").alias("span_end"),
            F.lit(1).alias("pings"),
            F.when(is_free(), 1).otherwise(0).alias("free_pings"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.spans.upsert(self.spans.reduce(batch), batch_id)

    def result(self) -> DataFrame:
        sessions = merge_spans(
            self.spans.read(),
            ["driver_id"],
            max_gap=SESSION_GAP_MS * MICROS_PER_MS,
            block_width=DAY * MICROS_PER_MS,
            totals={"pings": F.sum, "free_pings": F.sum},
        )
        return sessions.select(
            "driver_id",
            bucket_number("span_start", MICROS_PER_MS).alias("start_ts"),
            bucket_number("span_end", MICROS_PER_MS).alias("end_ts"),
            "pings",
            "free_pings",
        )
