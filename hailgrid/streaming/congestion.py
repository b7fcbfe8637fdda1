"""Additional congestion streams: watermarked final aggregates and congestion alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailgrid.functions.clock import MINUTE, bucket_end
from hailgrid.functions.trips import is_usable, is_valid, traffic_totals
from hailgrid.plans import congestion
from hailgrid.sinks.parquet import write_and_read
from hailgrid.sinks.tables import latest_by
from hailgrid.sources import events
from hailgrid.sources.brokers import Broker
from hailgrid.sources.topics import TRIPS, arrival_day, union_topics
from hailgrid.streaming.analysis import CongestionStream
from hailgrid.streaming.instalments import IncrementalFeed
from hailgrid.streaming.jobs import TableJob, WatermarkedJob
from hailgrid.workspace import cached, compute_scalar_aggregate

ALERT_BUCKET_MS = 5 * MINUTE
ALERT_MIN_TRIPS = 2
# Alert when the speed falls below this fraction of the cell's baseline speed.
ALERT_SPEED_RATIO = 0.7

_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_KEYS = CongestionStream.keys
_TOTALS_SCHEMA = (
    "reporting_ts bigint, dropoff_geohash string, trips bigint,"
    " total_distance double, total_duration double"
)


class FinalCongestionStream(WatermarkedJob):
    """Appends each congestion row once, when its window closes. Late trips are dropped."""

    topics = (TRIPS,)

    def source(self, records: DataFrame) -> DataFrame:
        valid_trips = events.trips(records).filter(is_valid())
        required_columns = (
            "dropoff_geohash",
            "trip_distance",
            "pickup_epoch",
            "dropoff_epoch",
        )
        bucket = F.window("record_time", f"{congestion.BUCKET_MS} milliseconds")
        return (
            self.with_watermark(valid_trips.select("record_time", *required_columns))
            .groupBy(bucket, "dropoff_geohash")
            .agg(F.count("*").alias("trips"), *traffic_totals())
            .select(F.unix_millis("window.end").alias("reporting_ts"), "*")
            .drop("window")
        )

    def writer(self, stream: DataFrame, broker: Broker) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(f"{self.folder}/table")

    def replay_by_day(self, trip_records: DataFrame) -> DataFrame:
        """Replay a complete log with one micro-batch per arrival day and return the result."""
        feed = IncrementalFeed(self.spark, f"{self.folder}/days")
        feed.prepare(union_topics({TRIPS: trip_records}), arrival_day())
        # Skip no-data micro-batches, since the next day's batch closes the same windows.
        self.stream_session.conf.set(_NO_DATA_BATCHES_CONF, False)
        query = self.start_with(feed.broker, processingTime="0 seconds")
        self.stream_session.conf.set(_NO_DATA_BATCHES_CONF, True)
        try:
            query.processAllAvailable()
            for _ in feed.deliveries():
                query.processAllAvailable()
        finally:
            query.stop()
        result = self.run_to_end(feed.broker)
        self.write_late_report(trip_records)
        return result

    def write_late_report(self, trip_records: DataFrame) -> DataFrame:
        """Write and return `valid_trips`, `counted_trips` and `late_trips` for the closed windows.

        Spark's built-in metric counts dropped partial aggregates rather than trips.
        """
        last_window_end = F.lit(
            compute_scalar_aggregate(self.result(), F.max("reporting_ts"))
        )
        trips = events.trips(trip_records).filter(
            is_valid() & (F.col("record_ts") < last_window_end)
        )
        input_counts = trips.selectExpr("1L AS valid", "0L AS counted")
        report = input_counts.union(self.result().selectExpr("0L", "trips")).selectExpr(
            "zeroifnull(sum(valid)) AS valid_trips",
            "zeroifnull(sum(counted)) AS counted_trips",
            "zeroifnull(sum(valid - counted)) AS late_trips",
        )
        return write_and_read(report, f"{self.folder}/late-report")


class CongestionAlertStream(TableJob):
    """Raises alerts for five-minute buckets in which a cell's speed is well below its baseline.

    Each alert is a single row, even if its trips span several batches. Late trips update that row
    and retract the alert if the revised speed is no longer below the threshold.
    """

    topics = (TRIPS,)

    def __init__(self, spark: SparkSession, folder: str, baselines: DataFrame):
        """`baselines` maps `dropoff_geohash` to `baseline_mph` and is re-read for every batch."""
        super().__init__(spark, folder)
        self._baselines = baselines
        self._totals = self.keyed_table(
            "totals", _TOTALS_SCHEMA, _KEYS, F.sum, "reporting_ts"
        )
        schema = (
            "reporting_ts bigint, dropoff_geohash string, trips bigint, speed_mph double,"
            " baseline_mph double, is_slow boolean"
        )
        self.alerts = self.keyed_table(
            "alerts", schema, _KEYS, latest_by("trips"), "reporting_ts"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bucket = bucket_end("record_ts", ALERT_BUCKET_MS).alias("reporting_ts")
        deltas = (
            events.trips(batch)
            .filter(is_usable())
            .groupBy(bucket, "dropoff_geohash")
            .agg(F.count("*").alias("trips"), *traffic_totals())
        )
        with cached(deltas):
            self._totals.upsert(deltas, batch_id)
            existing = self.alerts.read_keys_of(deltas).select(
                *_KEYS, F.lit(True).alias("was_raised")
            )
            speeds = (
                self._totals.read_keys_of(deltas)
                .filter(F.col("trips") >= ALERT_MIN_TRIPS)
                .join(self._baselines, "dropoff_geohash")
                .withColumn(
                    "speed_mph", F.col("total_distance") / F.col("total_duration")
                )
                .withColumn(
                    "is_slow",
                    F.expr(f"speed_mph < {ALERT_SPEED_RATIO}D * baseline_mph"),
                )
            )
            alert_updates = speeds.join(existing, _KEYS, "left").filter(
                "is_slow OR was_raised"
            )
            self.alerts.upsert(alert_updates, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().filter("is_slow").drop("is_slow")
