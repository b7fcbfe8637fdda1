"""The five event topics, with their shared record schema and per-topic payload schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, bucket_number
from hailgrid.functions.payloads import with_parsed_fields

# record_time is set by the producer and is the event time for every job.
RECORD_SCHEMA = (
    "record_id bigint, record_time timestamp_ltz, arrival_time timestamp_ltz,"
    " record_key string, payload string"
)


@dataclass(frozen=True)
class Topic:
    name: str
    payload_schema: str

    @property
    def field_names(self) -> list[str]:
        return [field.split()[0] for field in self.payload_schema.split(",")]


# Schemas of the payloads that producers send. JSON field names are case-sensitive.
BOOKINGS = Topic(
    "booking_topic",
    "booking_id string, booking_time_epoch bigint,"
    " booking_latitude double, booking_longitude double",
)
PINGS = Topic(
    "ping_topic",
    "driver_id string, driver_last_ping bigint, driver_available bigint,"
    " driver_latitude double, driver_longitude double",
)
TRIPS = Topic(
    "trip_topic",
    "pickup_epoch bigint, pickup_latitude double, pickup_longitude double,"
    " dropoff_epoch bigint, dropoff_latitude double, dropoff_longitude double,"
    " trip_distance double, fare_amount double, total_amount double",
)
SURGE = Topic(
    "surge_topic", "BOOKING_GEOHASH string, BOOKING_ID string, DRIVER_ID string"
)
WEATHER = Topic(
    "weather_topic",
    "start_epoch bigint, end_epoch bigint, condition string,"
    " dew_point double, humidity double, temperature double, wind_speed double",
)
ALL_TOPICS = (BOOKINGS, PINGS, TRIPS, SURGE, WEATHER)


def arrival_day() -> Column:
    """Return a record's UTC arrival day as the number of days since the epoch."""
    return bucket_number(F.unix_millis("arrival_time"), DAY)


def with_epoch_times(records: DataFrame) -> DataFrame:
    """Add `record_ts` and `arrival_ts` in epoch milliseconds, and `record_us` in microseconds."""
    return records.selectExpr(
        "*",
        "unix_millis(record_time) AS record_ts",
        "unix_micros(record_time) AS record_us",
        "unix_millis(arrival_time) AS arrival_ts",
    )


def decode(records: DataFrame, topic: Topic) -> DataFrame:
    """Add parsed payload fields, `malformed` and epoch times to batch or streaming records."""
    return with_epoch_times(
        with_parsed_fields(records, "payload", topic.payload_schema)
    )


def union_topics(topic_dfs: Mapping[Topic, DataFrame]) -> DataFrame:
    """Union the records of several topics, adding a `topic` column with the source topic's name."""
    tagged_dfs = (
        df.withColumn("topic", F.lit(topic.name)) for topic, df in topic_dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
