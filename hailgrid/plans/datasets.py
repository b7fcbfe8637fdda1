"""Batch job that converts the CSV exports into four time-ordered JSON Lines datasets.

Bookings and pings are not recorded in the exports. They are derived by sampling combinations of
each trip's times and locations.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.geo import geohash
from hailgrid.session import run_concurrently
from hailgrid.sinks.json_lines import write_ordered_json
from hailgrid.sources.exports import (
    read_trip_export,
    read_weather_export,
    parse_trip_export,
    parse_weather_export,
)
from hailgrid.workspace import cached

# An event id is a prefix followed by the candidate's random value multiplied by this scale.
_ID_SCALE = 1_000_000_000


@dataclass(frozen=True)
class SamplingConfig:
    """A trip's candidate (time, location) pairs and the threshold their random value must exceed."""

    combinations: tuple[tuple[str, str], ...]
    threshold: float
    id_prefix: str


BOOKING_SAMPLING = SamplingConfig(
    (
        ("pickup", "pickup"),
        ("dropoff", "pickup"),
        ("pickup", "dropoff"),
        ("dropoff", "dropoff"),
    ),
    threshold=0.6,
    id_prefix="B",
)
PING_SAMPLING = SamplingConfig(
    (("pickup", "pickup"), ("dropoff", "dropoff"), ("pickup", "dropoff")),
    threshold=0.5,
    id_prefix="D",
)


def sample_events(trips: DataFrame, config: SamplingConfig, seed: int) -> DataFrame:
    """Sample events in one scan, returning `id`, `time`, `latitude`, `longitude` and `geohash`.

    Random values are seeded per input partition and generated before any shuffle, so task retries
    are deterministic, while duplicate trips are still sampled independently.
    """
    candidates = ", ".join(
        f"{time}_epoch, {location}_latitude, {location}_longitude"
        for time, location in config.combinations
    )
    # Spark adds the partition index to the seed; the bit shifts prevent seed collisions.
    random_value = F.rand((seed << 40) + (ord(config.id_prefix) << 32))
    event_id = F.concat(F.lit(config.id_prefix), F.floor(F.col("draw") * _ID_SCALE))
    count = len(config.combinations)
    return (
        trips.selectExpr(f"stack({count}, {candidates}) AS (time, latitude, longitude)")
        .withColumn("draw", random_value)
        .filter(F.col("draw") > config.threshold)
        .select(event_id.alias("id"), "time", "latitude", "longitude")
        .withColumn("geohash", geohash("latitude", "longitude"))
    )


def build_trips_dataset(trip_export: DataFrame) -> DataFrame:
    """Parse every exported row into the dataset schema, with single-precision amounts."""
    return parse_trip_export(trip_export, amount_type="float")


def write_trips(trips: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `trips` dataset and return its contents."""
    return write_ordered_json(trips, f"{output_dir}/trips", ["pickup_epoch"])


def write_booking_requests(
    trips: DataFrame, output_dir: str, seed: int = 0
) -> DataFrame:
    """Overwrite the `booking-requests` folder and return its contents."""
    bookings = sample_events(trips, BOOKING_SAMPLING, seed).toDF(
        "booking_id",
        "booking_time_epoch",
        "booking_latitude",
        "booking_longitude",
        "booking_geohash",
    )
    return write_ordered_json(
        bookings, f"{output_dir}/booking-requests", ["booking_time_epoch"]
    )


def write_driver_pings(trips: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Overwrite the `driver-ping` dataset and return its contents. All drivers are available."""
    pings = (
        sample_events(trips, PING_SAMPLING, seed)
        .toDF(
            "driver_id",
            "driver_last_ping",
            "driver_latitude",
            "driver_longitude",
            "driver_geohash",
        )
        .withColumn("driver_available", F.lit(1))
    )
    return write_ordered_json(pings, f"{output_dir}/driver-ping", ["driver_last_ping"])


def write_weather(weather_export: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `weather` dataset with every exported reading and return its contents."""
    readings = parse_weather_export(weather_export)
    return write_ordered_json(readings, f"{output_dir}/weather", ["start_epoch"])


def generate_datasets(
    spark: SparkSession,
    trip_path: str,
    weather_path: str,
    output_dir: str,
    file_format: str = "csv",
    seed: int = 0,
) -> DataFrame:
    """Overwrite all four datasets and return each one's `candidate_rows` and `written_rows`."""
    trips = build_trips_dataset(read_trip_export(spark, trip_path, file_format))
    weather = read_weather_export(spark, weather_path, file_format)
    # Each ordered write reads its input twice, so cache to avoid parsing the export six times.
    with cached(trips):
        trip_count = trips.count()
        run_concurrently(
            spark,
            lambda: write_trips(trips, output_dir),
            lambda: write_booking_requests(trips, output_dir, seed),
            lambda: write_driver_pings(trips, output_dir, seed),
            lambda: write_weather(weather, output_dir),
        )
    candidate_counts = {
        "trips": trip_count,
        "booking-requests": trip_count * len(BOOKING_SAMPLING.combinations),
        "driver-ping": trip_count * len(PING_SAMPLING.combinations),
        "weather": weather.count(),
    }
    row_counts = (
        spark.read.text(f"{output_dir}/{dataset}").selectExpr(
            f"'{dataset}' AS dataset",
            f"{count}L AS candidate_rows",
            "count(*) AS written_rows",
        )
        for dataset, count in candidate_counts.items()
    )
    return reduce(DataFrame.union, row_counts)
