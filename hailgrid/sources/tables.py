"""Reader for a data directory with one Parquet table per topic and per export."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hailgrid.sources import events
from hailgrid.sources.brokers import FolderBroker
from hailgrid.sources.exports import TRIP_COLUMNS, WEATHER_HEADERS, parse_trip_export
from hailgrid.sources.topics import (
    ALL_TOPICS,
    BOOKINGS,
    PINGS,
    SURGE,
    TRIPS,
    WEATHER,
    Topic,
    union_topics,
)


class TableReader:
    """Reads `<data_dir>/<table>.parquet` with explicit schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.broker = FolderBroker(spark, data_dir)

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def records(self, topic: Topic) -> DataFrame:
        return self.broker.read(topic.name)

    def records_of_topics(self, topics: Iterable[Topic] = ALL_TOPICS) -> DataFrame:
        return union_topics({topic: self.records(topic) for topic in topics})

    def trips(self) -> DataFrame:
        return events.trips(self.records(TRIPS))

    def bookings(self) -> DataFrame:
        return events.bookings(self.records(BOOKINGS))

    def pings(self) -> DataFrame:
        return events.pings(self.records(PINGS))

    def surge_pairs(self) -> DataFrame:
        return events.surge_pairs(self.records(SURGE))

    def weather_readings(self) -> DataFrame:
        return events.weather_readings(self.records(WEATHER))

    def trip_export(self) -> DataFrame:
        return self._read(
            "trip_csv", ", ".join(f"{name} string" for name in TRIP_COLUMNS)
        )

    def trip_history(self) -> DataFrame:
        """Return the exported trips with the same typed and derived columns as live trips."""
        return events.add_trip_columns(parse_trip_export(self.trip_export()))

    def weather_export(self) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in WEATHER_HEADERS.values())
        return self._read("weather_csv", schema)

    def trip_lines(self) -> DataFrame:
        return self._read(
            "trip_lines", "line_id bigint, file_name string, line_text string"
        )

    def replay_lines(self) -> DataFrame:
        return self._read(
            "replay_lines", "line_id bigint, dataset string, line_text string"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
