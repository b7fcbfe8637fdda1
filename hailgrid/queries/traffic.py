"""Reports on congestion, trips and weather."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import congestion, overview, trips, weather
from hailgrid.sources.exports import parse_weather_export
from hailgrid.sources.tables import TableReader


def congestion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-compute 5-second distance and duration totals per dropoff cell from the trip topic."""
    return congestion.compute_totals(TableReader(spark, data_dir).trips())


def congestion_speed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed per hour and cell, with the hour-over-hour change."""
    return congestion.hourly_speed_change(TableReader(spark, data_dir).trips())


def congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's hourly median speed with its free-flow speed."""
    return congestion.slowdown_index(TableReader(spark, data_dir).trips())


def congestion_geohash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily congestion from cells to coarser geohash levels and a citywide total."""
    return congestion.daily_rollup(TableReader(spark, data_dir).trips())


def congestion_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each 5-second congestion row with the weather for its hour."""
    tables = TableReader(spark, data_dir)
    return congestion.totals_with_weather(tables.trips(), tables.weather_readings())


def congestion_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each cell's typical weekly traffic profile from the trip export."""
    return congestion.week_profile(TableReader(spark, data_dir).trip_history())


def activity_event_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union bookings, pings, pickups and dropoffs into one event table."""
    tables = TableReader(spark, data_dir)
    return overview.union_activity_events(
        tables.bookings(), tables.pings(), tables.trips()
    )


def trips_valid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with their pickup and dropoff cells."""
    return trips.get_valid_trips_with_cells(TableReader(spark, data_dir).trips())


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in progress citywide for each minute."""
    return trips.count_in_progress(TableReader(spark, data_dir).trips())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers among trips of similar length."""
    return trips.find_fare_outliers(TableReader(spark, data_dir).trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that could have been pooled into a shared ride."""
    return trips.find_poolable_trips(TableReader(spark, data_dir).trips())


def trips_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trip to the latest weather reading at pickup time."""
    tables = TableReader(spark, data_dir)
    return weather.weather_at_pickup(tables.trips(), tables.weather_readings())


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly temperature series per station."""
    return weather.hourly_temperatures(TableReader(spark, data_dir).weather_readings())


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and speed by weather condition from the trip and weather exports."""
    tables = TableReader(spark, data_dir)
    return weather.demand_by_condition(
        tables.trip_history(), parse_weather_export(tables.weather_export())
    )
