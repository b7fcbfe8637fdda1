"""Surge reports comparing demand with supply."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import overview, pairing, surge, trips
from hailgrid.sources.tables import TableReader
from hailgrid.workspace import materialize


def _materialize_bookings_and_pings(tables: TableReader) -> DataFrame:
    return materialize(
        pairing.union_bookings_and_pings(tables.bookings(), tables.pings()),
        "both-sides",
    )


def surge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-compute 10-second distinct request and driver counts per cell from the surge topic."""
    return surge.counts(TableReader(spark, data_dir).surge_pairs())


def booking_ping_match_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill matches by joining stored bookings to recent preceding pings in one batch."""
    records = _materialize_bookings_and_pings(TableReader(spark, data_dir))
    return pairing.join_bookings_to_pings(
        records, materialize(pairing.find_skewed_slots(records), "crowded-slots")
    )


def surge_from_raw_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill surge counts from stored bookings and pings in one batch."""
    return pairing.surge_counts(
        _materialize_bookings_and_pings(TableReader(spark, data_dir))
    )


def surge_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per driver by 10-second bucket and cell, raw and smoothed over a minute."""
    return surge.compute_surge_ratios(TableReader(spark, data_dir).surge_pairs())


def top_surge_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cells per hour by excess of requests over drivers."""
    return surge.top_cells(TableReader(spark, data_dir).surge_pairs())


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a cell has more requests than drivers."""
    return surge.find_surge_episodes(TableReader(spark, data_dir).surge_pairs())


def surge_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and drivers across each cell and its eight neighbours."""
    return surge.neighbourhood_counts(TableReader(spark, data_dir).surge_pairs())


def surge_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often demand exceeds supply for each weather condition."""
    tables = TableReader(spark, data_dir)
    return surge.shortage_by_condition(tables.surge_pairs(), tables.weather_readings())


def surge_congestion_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between hourly supply shortage and traffic speed per cell."""
    tables = TableReader(spark, data_dir)
    return overview.speed_pressure_correlation(tables.trips(), tables.surge_pairs())


def trip_surge_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trip to the latest surge reported for its pickup cell before pickup."""
    tables = TableReader(spark, data_dir)
    return trips.surge_at_pickup(tables.trips(), tables.surge_pairs())
