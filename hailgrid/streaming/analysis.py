"""The three analysis streams: congestion, surge and weather."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import utc_date
from hailgrid.plans import congestion, surge, weather
from hailgrid.session import run_concurrently
from hailgrid.sinks.connectors import ConnectorSink
from hailgrid.sources import events
from hailgrid.sources.brokers import Broker
from hailgrid.sources.topics import SURGE, TRIPS, WEATHER
from hailgrid.streaming.jobs import TableJob, run_together
from hailgrid.workspace import cached

WEATHER_SCHEMA = (
    "start_ts bigint, end_ts bigint, record_id bigint, condition string,"
    " dew_point double, humidity double, temperature double, wind_speed double"
)


@dataclass(frozen=True)
class MirrorSinks:
    """External sinks that mirror the writes to a job's index and table."""

    index: ConnectorSink | None = None
    table: ConnectorSink | None = None


class DualSinkJob(TableJob):
    """Appends each batch's increments to an index and keeps running totals in a keyed table."""

    schema: str
    keys: list[str]

    def __init__(
        self, spark: SparkSession, folder: str, mirrors: MirrorSinks = MirrorSinks()
    ):
        super().__init__(spark, folder)
        self.index = self.append_table(
            "index", f"{self.schema}, batch_id bigint", "reporting_ts"
        )
        self.table = self.keyed_table(
            "table", self.schema, self.keys, F.sum, "reporting_ts"
        )
        self._mirrors = mirrors

    def deliver(self, increments: DataFrame, batch_id: int) -> None:
        with cached(increments):
            index_df = increments.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            run_concurrently(
                self.spark,
                lambda: self.index.append(index_df, batch_id),
                lambda: self.table.upsert(increments, batch_id),
            )
            if self._mirrors.index:
                self._mirrors.index.write(index_df, [*self.keys, "batch_id"])
            if self._mirrors.table:
                self._mirrors.table.write(
                    self.table.read_keys_of(increments), self.keys
                )

    def result(self) -> DataFrame:
        return self.table.read()


class CongestionStream(DualSinkJob):
    """Sums the distance and duration of valid trips per 5-second window and dropoff geohash."""

    topics = (TRIPS,)
    schema = "reporting_ts bigint, dropoff_geohash string, total_distance double, total_duration double"
    keys = ["reporting_ts", "dropoff_geohash"]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliver(congestion.compute_totals(events.trips(batch_df)), batch_id)


class SurgeStream(DualSinkJob):
    """Computes exact distinct counts of requests and drivers per 10-second window and geohash.

    Distinct counts are not additive across batches, so the IDs seen for each key are stored and
    each batch counts only its new IDs.
    """

    topics = (SURGE,)
    schema = (
        "reporting_ts bigint, geohash string, num_requests bigint, num_drivers bigint"
    )
    keys = ["reporting_ts", "geohash"]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = self.append_table(
            "seen",
            "reporting_ts bigint, geohash string, booking_id string, driver_id string",
            "reporting_ts",
        )
        ids = surge.explode_pair_ids(
            events.surge_pairs(batch_df), surge.reporting_ts(), "geohash"
        )
        seen_table.append_unseen(ids.distinct(), batch_id)
        new_ids = seen_table.read_last_load().groupBy(*self.keys)
        increments = new_ids.agg(
            F.count("booking_id").alias("num_requests"),
            F.count("driver_id").alias("num_drivers"),
        )
        self.deliver(increments, batch_id)


class WeatherStream(TableJob):
    """Stores every weather reading with the hourly window that contains its event time."""

    topics = (WEATHER,)
    trigger_seconds = 60

    def __init__(
        self, spark: SparkSession, folder: str, mirrors: MirrorSinks = MirrorSinks()
    ):
        super().__init__(spark, folder)
        self.table = self.append_table("table", WEATHER_SCHEMA, "start_ts")
        self._mirrors = mirrors

    def source(self, records: DataFrame) -> DataFrame:
        return weather.hour_intervals(events.weather_readings(records), "record_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)
        if self._mirrors.table:
            keys = ["record_id"]
            self._mirrors.table.write(self.table.read_last_load(), keys, omit=keys)

    def result(self) -> DataFrame:
        return self.table.read().drop("record_id")


class Analysis:
    """Runs the three streams in one session, each with its own directory and checkpoint."""

    kinds = {
        "congestion": CongestionStream,
        "surge": SurgeStream,
        "weather": WeatherStream,
    }
    topics = (TRIPS, SURGE, WEATHER)

    def __init__(self, spark: SparkSession, folder: str, **mirrors: MirrorSinks):
        self.jobs: dict[str, TableJob] = {
            name: job_class(spark, f"{folder}/{name}", mirrors.get(name, MirrorSinks()))
            for name, job_class in self.kinds.items()
        }

    def run(self, broker: Broker, live: bool = False) -> None:
        """Start or resume all three streams. If one fails, stop the run and raise its error."""
        run_together(self.jobs.values(), broker, live)

    def report(self) -> DataFrame:
        """Return the row count, time range and reconciliation control total per table and day."""
        daily_summaries = [
            self._days(
                "congestion",
                "reporting_ts",
                congestion.BUCKET_MS,
                F.sum("total_distance"),
            ),
            self._days(
                "surge",
                "reporting_ts",
                surge.BUCKET_MS,
                F.expr("sum(num_requests + num_drivers)"),
            ),
            self._days("weather", "start_ts", 0, F.count("temperature")),
        ]
        return reduce(DataFrame.union, daily_summaries)

    def _days(
        self, table: str, time_col: str, offset_ms: int, control_total: Column
    ) -> DataFrame:
        day = utc_date(F.col(time_col) - offset_ms)
        df = self.jobs[table].result()
        return df.groupBy(
            F.lit(table).alias("table_name"), day.alias("report_day")
        ).agg(
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            F.zeroifnull(control_total).cast("double").alias("control_total"),
        )
