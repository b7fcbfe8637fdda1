"""Tables that combine data from multiple topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MINUTE, bucket_start, utc_date
from hailgrid.functions.geo import geohash, coordinates_in_range
from hailgrid.functions.trips import DROPOFF, is_valid, traffic_totals
from hailgrid.plans import congestion, surge
from hailgrid.plans.weather import with_hourly_weather
from hailgrid.sinks.parquet import write_and_read

MIN_CORRELATION_HOURS = 3

# Relative tolerance for treating ratios of floating-point sums as equal.
_EPSILON = 1e-12


def union_activity_events(
    bookings: DataFrame, pings: DataFrame, trips: DataFrame
) -> DataFrame:
    """Union bookings, pings, pickups and dropoffs into a common schema.

    No rows are filtered or deduplicated.
    """
    coordinates = ("latitude", "longitude")
    trip_events = trips.selectExpr(
        "record_id",
        "stack(2, 'pickup', pickup_epoch, pickup_latitude, pickup_longitude,"
        " 'dropoff', dropoff_epoch, dropoff_latitude, dropoff_longitude)"
        " AS (event_type, event_epoch, latitude, longitude)",
    ).selectExpr(
        "event_type",
        "record_id",
        "string(NULL) AS actor_id",
        "event_epoch",
        *coordinates
    )
    booking_events = bookings.selectExpr(
        "'booking'", "record_id", "booking_id", "booking_time_epoch", *coordinates
    )
    ping_events = pings.selectExpr(
        "'ping'", "record_id", "driver_id", "driver_last_ping", *coordinates
    )
    return (
        trip_events.union(booking_events)
        .union(ping_events)
        .withColumn("geohash", geohash(*coordinates))
    )


def write_cell_dashboard(
    trips: DataFrame, pairs: DataFrame, readings: DataFrame, path: str
) -> DataFrame:
    """Overwrite and return the serving table of traffic, surge and weather per minute and cell."""
    minute = bucket_start("record_ts", MINUTE).alias("minute_ts")
    traffic = (
        trips.filter(is_valid() & coordinates_in_range(*DROPOFF))
        .groupBy(minute, F.col("dropoff_geohash").alias("geohash"))
        .agg(F.count("*").alias("trips"), *traffic_totals())
    )
    joined = traffic.join(
        surge.cell_counts(pairs, minute), ["minute_ts", "geohash"], "full"
    )
    cell_metrics = joined.fillna(0, ["trips", "num_requests", "num_drivers"])
    dashboard = with_hourly_weather(cell_metrics, "minute_ts", readings, "condition")
    return write_and_read(
        dashboard.withColumn("day", utc_date("minute_ts")), path, "day"
    ).drop("day")


def speed_pressure_correlation(trips: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each cell's Pearson correlation of hourly speed and pressure (requests per driver)."""
    speeds = congestion.hourly_speed(trips).withColumnRenamed(
        "dropoff_geohash", "geohash"
    )
    pressures = (
        surge.cell_counts(pairs, bucket_start("record_ts", HOUR).alias("hour_ts"))
        .filter("num_drivers > 0")
        .withColumn("pressure", F.col("num_requests") / F.col("num_drivers"))
    )

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > F.max(column) * _EPSILON

    has_enough_hours = F.count("*") >= MIN_CORRELATION_HOURS
    pearson = F.try_divide(
        F.covar_pop("speed_mph", "pressure"),
        F.stddev_pop("speed_mph") * F.stddev_pop("pressure"),
    )
    is_defined = has_enough_hours & has_variance("speed_mph") & has_variance("pressure")
    return (
        speeds.join(pressures, ["hour_ts", "geohash"])
        .groupBy("geohash")
        .agg(
            F.count("*").alias("hours"),
            F.avg("speed_mph").alias("mean_speed_mph"),
            F.avg("pressure").alias("mean_pressure"),
            F.when(is_defined, pearson).alias("correlation"),
        )
    )
