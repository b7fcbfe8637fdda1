"""Jobs that build datasets from the CSV exports and replay them into topics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.clock import midnight_ms
from hailgrid.plans import datasets, replay
from hailgrid.sources.brokers import FolderBroker
from hailgrid.sources.exports import split_trip_lines
from hailgrid.sources.tables import TableReader
from hailgrid.sources.topics import TRIPS
from hailgrid.streaming.chains import run_congestion_pipeline, run_surge_pipeline
from hailgrid.workspace import resolve_output_folder

DATASET_PACE = replay.RateLimit(burst_size=20, pause_seconds=2)
EXPORT_PACE = replay.RateLimit(burst_size=100, pause_seconds=2)
REPLAY_DAY = date(2024, 4, 1)


def generate_datasets(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write all four JSON-lines datasets and report their sizes."""
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_folder(spark, keep, "datasets")
    return datasets.generate_datasets(
        spark,
        tables.path("trip_csv"),
        tables.path("weather_csv"),
        output_dir,
        file_format="parquet",
    )


def trips_dataset(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Parse the trip export into typed columns and write it sorted by pickup time."""
    trips = datasets.build_trips_dataset(TableReader(spark, data_dir).trip_export())
    return datasets.write_trips(trips, resolve_output_folder(spark, keep, "datasets"))


def booking_requests_dataset(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write booking requests sampled from the timestamps and locations of exported trips."""
    trips = datasets.build_trips_dataset(TableReader(spark, data_dir).trip_export())
    return datasets.write_booking_requests(
        trips, resolve_output_folder(spark, keep, "datasets")
    )


def driver_pings_dataset(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write available-driver pings sampled from the timestamps and locations of exported trips."""
    trips = datasets.build_trips_dataset(TableReader(spark, data_dir).trip_export())
    return datasets.write_driver_pings(
        trips, resolve_output_folder(spark, keep, "datasets")
    )


def weather_dataset(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Parse the weather export into typed columns and write it sorted by hour."""
    export = TableReader(spark, data_dir).weather_export()
    return datasets.write_weather(
        export, resolve_output_folder(spark, keep, "datasets")
    )


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw CSV lines into named string columns and flag lines with the wrong field count."""
    return split_trip_lines(TableReader(spark, data_dir).trip_lines())


def replay_keyed_messages(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Publish pending dataset lines to their topics and return each line's message and status."""
    lines = TableReader(spark, data_dir).replay_lines()
    output_dir = resolve_output_folder(spark, keep, "replay")
    broker = FolderBroker(spark, f"{output_dir}/topics")
    return replay.Replay(
        broker, DATASET_PACE, f"{output_dir}/quarantine"
    ).send_line_table(lines)


def trips_time_ordered_export(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Export the trip topic sorted by pickup time and return each record's output location."""
    records = TableReader(spark, data_dir).records(TRIPS)
    return replay.export_in_pickup_order(
        records, resolve_output_folder(spark, keep, "export")
    )


def csv_to_congestion(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Compute congestion from the trip export: build a dataset, replay it and run the stream."""
    export = TableReader(spark, data_dir).trip_export()
    output_dir = resolve_output_folder(spark, keep, "chain")
    return run_congestion_pipeline(
        export, output_dir, EXPORT_PACE, midnight_ms(REPLAY_DAY)
    )


def replay_to_surge(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Replay and join booking and ping lines, then return the surge counts from both sinks."""
    lines = TableReader(spark, data_dir).replay_lines()
    output_dir = resolve_output_folder(spark, keep, "chain")
    return run_surge_pipeline(lines, output_dir, DATASET_PACE, midnight_ms(REPLAY_DAY))
