"""Fit a tariff (base fare, price per mile and price per minute) by least squares."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.trips import is_usable, trip_minutes

# Treat miles and minutes as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


class Tariff(NamedTuple):
    base_fare: float
    per_mile: float
    per_minute: float

    def fare(self) -> Column:
        distance_charge = F.col("trip_distance") * self.per_mile
        return distance_charge + trip_minutes() * self.per_minute + self.base_fare


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(is_usable() & (F.col("fare_amount") > 0))


def fit_tariff(history: DataFrame) -> tuple[Tariff | None, int]:
    """Return the fitted tariff (None without a unique solution) and the training trip count.

    A single pass computes means and covariances, avoiding the catastrophic cancellation that
    affects raw sums of squares.
    """
    miles = F.col("trip_distance")
    minutes = trip_minutes()
    fare = F.col("fare_amount")
    (stats,) = (
        filter_paid_trips(history)
        .agg(
            F.count("*").alias("trips"),
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
            F.avg(miles).alias("miles"),
            F.avg(minutes).alias("minutes"),
            F.avg(fare).alias("fare"),
            F.var_pop(miles).alias("miles_miles"),
            F.var_pop(minutes).alias("minutes_minutes"),
            F.covar_pop(miles, minutes).alias("miles_minutes"),
            F.covar_pop(miles, fare).alias("miles_fare"),
            F.covar_pop(minutes, fare).alias("minutes_fare"),
        )
        .collect()
    )
    # Detect constants by min and max: rounding across partitions can leave their variance nonzero.
    if not stats.both_vary:
        return None, stats.trips
    variance_product = stats.miles_miles * stats.minutes_minutes
    determinant = variance_product - stats.miles_minutes**2
    if determinant <= variance_product * _COLLINEARITY_TOLERANCE:
        return None, stats.trips
    per_mile = (
        stats.minutes_minutes * stats.miles_fare
        - stats.miles_minutes * stats.minutes_fare
    )
    per_minute = (
        stats.miles_miles * stats.minutes_fare - stats.miles_minutes * stats.miles_fare
    )
    per_mile = per_mile / determinant
    per_minute = per_minute / determinant
    base_fare = stats.fare - per_mile * stats.miles - per_minute * stats.minutes
    return Tariff(base_fare, per_mile, per_minute), stats.trips


def evaluate_tariff(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return one row with the tariff fitted on `history` and its RMSE on `live`."""
    tariff, train_count = fit_tariff(history)
    null_double = F.lit(None).cast("double")
    prices = map(F.lit, tariff) if tariff else [null_double] * len(Tariff._fields)
    error = F.col("fare_amount") - tariff.fare() if tariff else null_double
    return filter_paid_trips(live).agg(
        *(price.alias(name) for name, price in zip(Tariff._fields, prices)),
        F.lit(train_count).cast("bigint").alias("train_trips"),
        F.count("*").alias("test_trips"),
        F.sqrt(F.avg(error * error)).alias("test_rmse"),
    )
