"""Streams that keep only the latest record per key, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import drivers, weather
from hailgrid.sinks.tables import KeyedTable, latest_by
from hailgrid.sources import events
from hailgrid.sources.topics import PINGS, WEATHER
from hailgrid.streaming.analysis import WEATHER_SCHEMA
from hailgrid.streaming.jobs import TableJob


class _LatestPerKeyJob(TableJob):
    table: KeyedTable

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.table.reduce(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentWeatherStream(_LatestPerKeyJob):
    """Keeps the last logged weather reading for each hour, across all stations."""

    topics = (WEATHER,)
    trigger_seconds = 60

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.keyed_table(
            "table", WEATHER_SCHEMA, ["start_ts"], latest_by("record_id"), "start_ts"
        )

    def source(self, records: DataFrame) -> DataFrame:
        return weather.hour_intervals(events.weather_readings(records), "record_id")


class DriverStateStream(_LatestPerKeyJob):
    """Keeps each driver's last known position and availability. Rows never expire."""

    topics = (PINGS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "driver_id string, record_id bigint, driver_last_ping bigint, driver_available bigint,"
            " driver_latitude double, driver_longitude double, geohash string"
        )
        keep_latest = latest_by("driver_last_ping", "record_id")
        self.table = self.keyed_table(
            "table", schema, ["driver_id"], keep_latest, time_column=None
        )

    def source(self, records: DataFrame) -> DataFrame:
        return (
            events.pings(records)
            .filter(drivers.is_tracked())
            .select(*self.table.columns)
        )
