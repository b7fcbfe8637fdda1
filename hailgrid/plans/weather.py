"""Weather tables and weather enrichment for trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, bucket_end, bucket_start
from hailgrid.functions.trips import is_usable, is_valid, traffic_totals
from hailgrid.operators.asof import asof_join
from hailgrid.workspace import materialize

ATTRIBUTES = ("condition", "dew_point", "humidity", "temperature", "wind_speed")

# Value that stations report for a missing measurement.
MISSING_VALUE_SENTINEL = -9999
READING_TTL_MS = 3 * HOUR

# Fill gaps in chunks of this duration so that a long gap does not produce one huge array.
_FILL_CHUNK_MS = 1000 * HOUR


def normalise_condition(column: str = "condition") -> Column:
    return F.lower(F.trim(column))


def hour_intervals(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each reading to the hourly interval (`start_ts`, `end_ts`) of its record timestamp."""
    return readings.select(
        bucket_start("record_ts", HOUR).alias("start_ts"),
        bucket_end("record_ts", HOUR).alias("end_ts"),
        *extra_columns,
        *ATTRIBUTES,
    )


def with_hourly_weather(
    df: DataFrame, time_column: Column | str, readings: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join the weather attributes for the hour containing `time_column`.

    Each hour uses its last reading by `record_id` that has a non-null condition.
    """
    hourly_weather = (
        readings.filter(F.col("condition").isNotNull())
        .groupBy(bucket_start("record_ts", HOUR).alias("weather_hour"))
        .agg(*(F.max_by(name, "record_id").alias(name) for name in attributes))
    )
    # Materialize the small hourly table so Spark knows its size when choosing a join strategy.
    return (
        df.withColumn("weather_hour", bucket_start(time_column, HOUR))
        .join(materialize(hourly_weather, "hourly-weather"), "weather_hour", "left")
        .drop("weather_hour")
    )


def weather_at_pickup(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each valid trip to the latest reading in the three hours up to its pickup.

    Readings with a null condition are ignored.
    """
    pickups = trips.filter(is_valid()).selectExpr(
        "record_id AS id", "pickup_epoch AS time"
    )
    valid_readings = readings.filter(F.col("condition").isNotNull()).selectExpr(
        "record_id AS id", "record_ts AS time", "condition", "temperature"
    )
    return asof_join(pickups, valid_readings, [], READING_TTL_MS).selectExpr(
        "id AS record_id",
        "fact.id AS weather_record_id",
        "time - fact.time AS age_ms",
        "fact.condition",
        "fact.temperature",
    )


def demand_by_condition(trips: DataFrame, typed_weather: DataFrame) -> DataFrame:
    """Aggregate demand and speed by weather condition, using each hour's most frequent one."""
    hourly_conditions = (
        typed_weather.dropna(subset=["start_epoch", "condition"])
        .groupBy(
            F.col("start_epoch").alias("hour_ts"),
            normalise_condition().alias("condition"),
        )
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("hour_ts")
        .agg(F.min(F.struct("rarity", "condition"))["condition"].alias("condition"))
    )
    hourly_totals = (
        trips.filter(is_usable())
        .groupBy(bucket_start("pickup_epoch", HOUR).alias("hour_ts"))
        .agg(F.count("*").alias("trips"), *traffic_totals())
    )
    return (
        hourly_totals.join(hourly_conditions, "hour_ts", "left")
        .groupBy("condition")
        .agg(
            F.count("*").alias("hours"),
            F.sum("trips").alias("trips"),
            F.avg("trips").alias("trips_per_hour"),
            (F.sum("total_distance") / F.sum("total_duration")).alias("speed_mph"),
        )
    )


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Return hourly temperatures per station, filling missing hours by linear interpolation."""
    hour = bucket_start("record_ts", HOUR).alias("hour")
    hourly_means = (
        readings.filter(
            F.col("record_key").isNotNull()
            & (F.col("temperature") != MISSING_VALUE_SENTINEL)
        )
        .groupBy(F.col("record_key").alias("station"), hour)
        .agg(F.count("*").alias("readings"), F.avg("temperature").alias("mean"))
    )
    # Each window partition has at most one row per hour, regardless of the station's reading count.
    station_window = Window.partitionBy("station").orderBy("hour")
    intervals = hourly_means.withColumns(
        {
            "next_hour": F.coalesce(
                F.lead("hour").over(station_window), F.col("hour") + HOUR
            ),
            "next_mean": F.lead("mean").over(station_window),
        }
    )
    chunk_end = f"least(chunk + {_FILL_CHUNK_MS}, next_hour) - 1"
    return (
        intervals.selectExpr(
            "*", f"explode(sequence(hour, next_hour - 1, {_FILL_CHUNK_MS})) AS chunk"
        )
        .selectExpr("*", f"explode(sequence(chunk, {chunk_end}, {HOUR})) AS hour_ts")
        .selectExpr(
            "station",
            "hour_ts",
            "IF(hour_ts = hour, readings, 0) AS readings",
            "IF(hour_ts = hour, mean,"
            " mean + (next_mean - mean) * ((hour_ts - hour) / (next_hour - hour))) AS temperature",
        )
    )
