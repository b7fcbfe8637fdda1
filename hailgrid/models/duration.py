"""Predict trip duration from the pickup time and the pickup and dropoff coordinates.

Travel time is distance times a pace that depends on the hour and the distance from the city centre,
so log duration is modelled linearly. Exponentiating the prediction gives a median rather than a
mean, which keeps the absolute error low and is robust to outliers from faulty meters.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import MINUTE, SECOND
from hailgrid.functions.geo import METRES_PER_MILE, distance_m
from hailgrid.functions.trips import (
    DROPOFF,
    MAX_USABLE_DISTANCE_MILES,
    MAX_USABLE_DURATION_MS,
    PICKUP,
    is_usable,
    straight_line_miles,
    trip_minutes,
)
from hailgrid.models.features import HOUR_CLASSES, hour_class, one_hot
from hailgrid.workspace import materialize

# Fallback prediction when there is no training data.
DEFAULT_MINUTES = 15.0

# Knots of the piecewise-linear log-distance term, in straight-line miles.
_DISTANCE_KNOTS = (0.05, 0.25, 1, 4, 16, 32)
_RIDGE_PENALTY = 1e-3
_LOG_MINUTES_RANGE = (
    math.log(SECOND / MINUTE),
    math.log(MAX_USABLE_DURATION_MS / MINUTE),
)


@dataclass(frozen=True)
class DurationModel:
    city_centre: tuple[float, float]
    regression: LinearRegressionModel

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, using only `pickup_epoch` and the four coordinates."""
        log_min, log_max = map(F.lit, _LOG_MINUTES_RANGE)
        minutes = F.exp(F.least(F.greatest("prediction", log_min), log_max))
        scored = self.regression.transform(_add_features(trips, self.city_centre))
        return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def fit_duration_model(history: DataFrame) -> DurationModel | None:
    """Fit the model on the usable trips, or return None if there are none."""
    train_df = history.filter(is_usable()).select(
        "pickup_epoch", *PICKUP, *DROPOFF, F.log(trip_minutes()).alias("label")
    )
    train_df = materialize(train_df, "examples")
    # Round first so that the approximate median does not depend on how the data is partitioned.
    (centre,) = train_df.agg(
        *(F.percentile_approx(F.round(c, 2), 0.5) for c in PICKUP)
    ).collect()
    if centre[0] is None:
        return None
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    return DurationModel(
        tuple(centre), estimator.fit(_add_features(train_df, tuple(centre)))
    )


def evaluate_durations(history: DataFrame, live: DataFrame) -> DataFrame:
    """Train on `history` and return actual and predicted minutes for each usable live trip."""
    model = fit_duration_model(history)
    trips = live.filter(is_usable())
    predictions = (
        model.predict(trips)
        if model
        else trips.withColumn("predicted_minutes", F.lit(DEFAULT_MINUTES))
    )
    actual = trip_minutes().alias("actual_minutes")
    return predictions.select("record_id", actual, "predicted_minutes")


def _add_features(trips: DataFrame, city_centre: tuple[float, float]) -> DataFrame:
    centre_sql = [f"({degrees!r}D)" for degrees in city_centre]
    distances = {
        "straight": straight_line_miles(),
        "pickup_out": distance_m(*centre_sql, *PICKUP) / METRES_PER_MILE,
        "dropoff_out": distance_m(*centre_sql, *DROPOFF) / METRES_PER_MILE,
    }
    # Cap the distances, since larger values come from bad GPS fixes.
    max_miles = F.lit(MAX_USABLE_DISTANCE_MILES)
    capped = {name: F.least(miles, max_miles) for name, miles in distances.items()}
    spline_terms = ", ".join(
        f"ln(greatest(straight / {knot}D, 1))" for knot in _DISTANCE_KNOTS
    )
    distance_features = F.expr(
        f"array({spline_terms}, log1p(pickup_out), log1p(dropoff_out))"
    )
    features = F.concat(distance_features, one_hot(F.col("hour_class"), HOUR_CLASSES))
    return trips.withColumns(
        {**capped, "hour_class": hour_class("pickup_epoch")}
    ).withColumn("features", array_to_vector(features))
