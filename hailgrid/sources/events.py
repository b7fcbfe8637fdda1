"""Decode batch or streaming topic records into typed events.

No rows are filtered here. Derived columns that a job does not use are pruned by Catalyst.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.geo import geohash
from hailgrid.functions.trips import DROPOFF, PICKUP
from hailgrid.sources.topics import BOOKINGS, PINGS, SURGE, TRIPS, WEATHER, decode

# Maps surge payload fields to internal column names.
SURGE_COLUMNS = {
    "BOOKING_GEOHASH": "geohash",
    "BOOKING_ID": "booking_id",
    "DRIVER_ID": "driver_id",
}


def add_trip_columns(typed_trips: DataFrame) -> DataFrame:
    """Add `duration_ms`, `pickup_geohash` and `dropoff_geohash` to the nine trip fields."""
    return typed_trips.select(
        "*",
        F.try_subtract("dropoff_epoch", "pickup_epoch").alias("duration_ms"),
        geohash(*PICKUP).alias("pickup_geohash"),
        geohash(*DROPOFF).alias("dropoff_geohash"),
    )


def trips(records: DataFrame) -> DataFrame:
    return add_trip_columns(decode(records, TRIPS))


def bookings(records: DataFrame) -> DataFrame:
    """Decode ride requests and add `latitude`, `longitude` and `geohash` columns."""
    return _add_location_columns(
        decode(records, BOOKINGS), "booking_latitude", "booking_longitude"
    )


def pings(records: DataFrame) -> DataFrame:
    """Decode driver location pings and add `latitude`, `longitude` and `geohash` columns."""
    return _add_location_columns(
        decode(records, PINGS), "driver_latitude", "driver_longitude"
    )


def surge_pairs(records: DataFrame) -> DataFrame:
    """Decode booking-driver pairs into `geohash`, `booking_id` and `driver_id` columns."""
    return decode(records, SURGE).withColumnsRenamed(SURGE_COLUMNS)


def weather_readings(records: DataFrame) -> DataFrame:
    return decode(records, WEATHER)


def _add_location_columns(
    events: DataFrame, latitude_col: str, longitude_col: str
) -> DataFrame:
    return events.select(
        "*",
        F.col(latitude_col).alias("latitude"),
        F.col(longitude_col).alias("longitude"),
        geohash(latitude_col, longitude_col).alias("geohash"),
    )
