"""Congestion reports: trip distance, duration and speed by dropoff cell."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import (
    HOUR,
    SECOND,
    bucket_end,
    bucket_start,
    hour_of_day,
    utc_date,
    weekday,
)
from hailgrid.functions.trips import (
    is_usable,
    is_valid,
    traffic_speed_mph,
    traffic_totals,
    trip_speed_mph,
)
from hailgrid.operators.percentiles import exact_percentiles
from hailgrid.plans.weather import with_hourly_weather
from hailgrid.sinks.parquet import (
    read_with_schema_of,
    replace_named_partitions,
    replace_partitions,
)

BUCKET_MS = 5 * SECOND
FREE_FLOW_PERCENTILE = 0.85
ROLLUP_PREFIX_LENGTHS = (6, 5, 4, 0)


def compute_totals(
    trips: DataFrame, time_column: str = "record_ts", within: Sequence[Column] = ()
) -> DataFrame:
    """Sum valid trips' distance and duration by 5-second `time_column` bucket and dropoff cell.

    `reporting_ts` is the bucket's exclusive end. Trips with a null dropoff cell form a separate
    group. `within` adds leading grouping columns.
    """
    return (
        trips.filter(is_valid())
        .groupBy(
            *within,
            bucket_end(time_column, BUCKET_MS).alias("reporting_ts"),
            "dropoff_geohash"
        )
        .agg(*traffic_totals())
    )


def backfill(
    history: DataFrame, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the daily partitions for `days`, defaulting to all days that `history` covers.

    Exported trips have no record time, so the dropoff time is used instead. A requested day with
    no valid trips in `history` is cleared. Returns the whole table.
    """
    totals = compute_totals(history, "dropoff_epoch").select(
        "reporting_ts",
        "dropoff_geohash",
        utc_date(F.col("reporting_ts") - BUCKET_MS).alias("report_day"),
        "total_distance",
        "total_duration",
    )
    if days is None:
        replace_partitions(totals, path, "report_day")
    else:
        replace_named_partitions(totals, path, "report_day", days)
    return read_with_schema_of(totals, path)


def totals_with_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Join the 5-second totals to the weather for the hour in which each bucket starts."""
    start = F.col("reporting_ts") - BUCKET_MS
    weather_columns = ("condition", "temperature", "wind_speed")
    return with_hourly_weather(compute_totals(trips), start, readings, *weather_columns)


def hourly_speed(trips: DataFrame) -> DataFrame:
    """Compute the count and speed of usable trips per hour of record time and dropoff cell."""
    return (
        trips.filter(is_usable())
        .groupBy(bucket_start("record_ts", HOUR).alias("hour_ts"), "dropoff_geohash")
        .agg(F.count("*").alias("trips"), traffic_speed_mph().alias("speed_mph"))
    )


def hourly_speed_change(trips: DataFrame) -> DataFrame:
    """Compare each cell's hourly speed with its speed in the previous clock hour."""
    # Skew is not a concern: each cell has one row per hour here, regardless of its trip count.
    previous_hour_window = (
        Window.partitionBy("dropoff_geohash")
        .orderBy("hour_ts")
        .rangeBetween(-HOUR, -HOUR)
    )
    return (
        hourly_speed(trips)
        .withColumn("previous_speed_mph", F.max("speed_mph").over(previous_hour_window))
        .withColumn("speed_ratio", F.try_divide("speed_mph", "previous_speed_mph"))
    )


def slowdown_index(trips: DataFrame) -> DataFrame:
    """Compare each cell's hourly median speed with its free-flow speed over all hours."""
    # Duplicate every trip under a null hour to get hourly and overall percentiles in one pass.
    hour_groups = F.array(bucket_start("record_ts", HOUR), F.lit(None))
    speeds = trips.filter(is_usable()).select(
        "dropoff_geohash",
        trip_speed_mph().alias("speed"),
        F.explode(hour_groups).alias("hour_ts"),
    )
    fractions = {"median_mph": 0.5, "fast_mph": FREE_FLOW_PERCENTILE}
    free_flow_speed = F.max(F.when(F.col("hour_ts").isNull(), F.col("fast_mph")))
    return (
        exact_percentiles(speeds, ["dropoff_geohash", "hour_ts"], "speed", fractions)
        .withColumn(
            "free_flow_mph", free_flow_speed.over(Window.partitionBy("dropoff_geohash"))
        )
        .filter(F.col("hour_ts").isNotNull())
        .selectExpr(
            "hour_ts",
            "dropoff_geohash",
            "size AS trips",
            "median_mph",
            "free_flow_mph",
            "try_divide(free_flow_mph, median_mph) AS slowdown",
        )
    )


def daily_rollup(trips: DataFrame) -> DataFrame:
    """Roll up daily totals by cell, by coarser geohash area, and city-wide (the empty prefix)."""
    cell_totals = (
        trips.filter(is_valid())
        .groupBy(utc_date("record_ts").alias("record_day"), "dropoff_geohash")
        .agg(F.count("*").alias("trips"), *traffic_totals())
    )
    area = F.expr("IF(prefix_length = 0, '', left(dropoff_geohash, prefix_length))")
    return (
        cell_totals.withColumn(
            "prefix_length", F.explode(F.lit(list(ROLLUP_PREFIX_LENGTHS)))
        )
        .groupBy("record_day", "prefix_length", area.alias("area"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trips", "total_distance", "total_duration")
            )
        )
    )


def week_profile(history: DataFrame) -> DataFrame:
    """Compute each cell's weekly profile: trip count and speed by dropoff weekday and hour."""
    hourly_totals = (
        history.filter(is_usable())
        .groupBy(
            "dropoff_geohash", bucket_start("dropoff_epoch", HOUR).alias("hour_ts")
        )
        .agg(F.count("*").alias("trips"), *traffic_totals())
    )
    cell_trips = F.sum("trips").over(Window.partitionBy("dropoff_geohash"))
    return (
        hourly_totals.groupBy(
            "dropoff_geohash",
            weekday("hour_ts").alias("weekday"),
            hour_of_day("hour_ts").alias("hour_of_day"),
        )
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("active_days"),
            (F.sum("total_distance") / F.sum("total_duration")).alias("speed_mph"),
        )
        .withColumn("trip_share", F.col("trips") / cell_trips)
    )


def baseline_speeds(history: DataFrame) -> DataFrame:
    """Compute the overall speed of usable trips per dropoff cell, as `baseline_mph`."""
    usable_trips = history.filter(is_usable())
    return usable_trips.groupBy("dropoff_geohash").agg(
        traffic_speed_mph().alias("baseline_mph")
    )
