"""Forecast hourly pickups per geohash cell for the week ahead.

Most cells have too few pickups to estimate their own seasonality. The forecast is therefore the
citywide average for the hour class multiplied by the cell's share. That share is shrunk towards the
cell's overall share, and approaches its share for the hour class as the sample size grows.

The full history is used. Days are downweighted by age and by low volume relative to a typical day,
since a nearly empty day contains only misdated trips. A day's weight applies to both its pickups
and the day count, so weighting never inflates an average.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, HOUR, WEEK, bucket_start, is_weekend
from hailgrid.functions.geo import coordinates_in_range
from hailgrid.functions.trips import PICKUP, is_valid
from hailgrid.models.features import hour_class
from hailgrid.workspace import materialize, compute_scalar_aggregate

HORIZON_MS = WEEK

# A day's weight is halved at this age, and likewise at this fraction of typical daily pickups.
_WEIGHT_HALF_LIFE_MS = 4 * WEEK
_HALF_WEIGHT_SHARE = 0.05
# Prior strength: the expected pickups at which cell history and city seasonality have equal weight.
_PRIOR_PICKUPS = 200.0


def forecast_pickups(trips: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return actual and predicted hourly pickups for the week from `cutoff_ms` (a UTC midnight).

    Covers every cell with a pickup before the cutoff. Later pickups never leak into predictions.
    """
    hourly = materialize(
        trips.filter(is_valid() & coordinates_in_range(*PICKUP))
        .groupBy(
            F.col("pickup_geohash").alias("geohash"),
            bucket_start("pickup_epoch", HOUR).alias("hour_ts"),
        )
        .agg(F.count("*").alias("pickups")),
        "hourly-pickups",
    )
    training = hourly.filter(F.col("hour_ts") < cutoff_ms)
    training = training.withColumn("day", bucket_start("hour_ts", DAY))
    day_weights = materialize(_day_weights(training, cutoff_ms), "day-weights")
    # Keep `seen` (weighted pickups) as a decimal until its final aggregation.
    weighted_pickups = materialize(
        training.join(day_weights, "day")
        .groupBy("geohash", "weekend", hour_class("hour_ts").alias("hour_class"))
        .agg(F.expr("sum(pickups * weight) AS seen")),
        "weighted-pickups",
    )
    hours = F.sequence(
        F.lit(cutoff_ms), F.lit(cutoff_ms + HORIZON_MS - HOUR), F.lit(HOUR)
    )
    expected = F.col("cell_pickups") * F.col("class_share")
    lift = (F.zeroifnull("seen").cast("double") + _PRIOR_PICKUPS) / (
        expected + _PRIOR_PICKUPS
    )
    return (
        weighted_pickups.groupBy("geohash")
        .agg(F.sum("seen").cast("double").alias("cell_pickups"))
        .withColumn("hour_ts", F.explode(hours))
        .withColumn("hour_class", hour_class("hour_ts"))
        .join(
            F.broadcast(_city_hourly_seasonality(weighted_pickups, day_weights)),
            "hour_class",
            "left",
        )
        .join(weighted_pickups, ["geohash", "hour_class"], "left")
        .join(
            hourly.filter(F.col("hour_ts") >= cutoff_ms), ["geohash", "hour_ts"], "left"
        )
        .select(
            "geohash",
            F.col("hour_ts").cast("bigint"),
            F.zeroifnull("pickups").alias("actual_pickups"),
            F.zeroifnull(F.try_divide(expected * lift, "days")).alias(
                "predicted_pickups"
            ),
        )
    )


def _day_weights(training: DataFrame, cutoff_ms: int) -> DataFrame:
    """Compute a `weight` for each `day`, as a decimal so that sums are order-independent."""
    daily = training.groupBy("day").agg(F.sum("pickups").cast("double").alias("size"))
    typical_volume = (
        compute_scalar_aggregate(daily, F.expr("sum(size * size) / sum(size)")) or 0
    )
    volume_weight = F.col("size") / (
        F.col("size") + _HALF_WEIGHT_SHARE * typical_volume
    )
    age = (float(cutoff_ms) - F.col("day")) / _WEIGHT_HALF_LIFE_MS
    weight = (volume_weight / (1 + age * age)).cast("decimal(16, 15)")
    return daily.select(
        "day", is_weekend("day").alias("weekend"), weight.alias("weight")
    )


def _city_hourly_seasonality(
    weighted_pickups: DataFrame, day_weights: DataFrame
) -> DataFrame:
    """Return the share of all pickups and weighted day count per `hour_class` (at most 48 rows)."""
    by_class = weighted_pickups.groupBy("hour_class", "weekend").agg(
        F.sum("seen").alias("seen")
    )
    total = F.sum("seen").over(Window.partitionBy())
    share = F.try_divide(F.col("seen").cast("double"), total.cast("double"))
    day_counts = day_weights.groupBy("weekend").agg(
        F.sum("weight").cast("double").alias("days")
    )
    return by_class.join(day_counts, "weekend").select(
        "hour_class", "days", share.alias("class_share")
    )
