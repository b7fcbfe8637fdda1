"""Anomaly scoring of trips against historical baselines.

Four signals are computed for every trip, each as a log ratio:

- `speed`: metered distance to duration. Outliers indicate a faulty meter or clock.
- `detour`: metered to straight-line distance. High indicates a detour, low a bad position or meter.
- `fare`: actual fare to the fare predicted by the fitted tariff. High indicates overcharging.
- `extras`: total amount to fare. Outliers indicate unusual fees or tips.

Each signal's median and spread are estimated per context and shrunk towards the global values,
more strongly for contexts with few trips. Quartiles are used for robustness, because the training
data contains the same anomalies that the model is meant to detect.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR
from hailgrid.functions.geo import is_valid_position
from hailgrid.functions.trips import DROPOFF, PICKUP, is_usable, straight_line_miles
from hailgrid.models.fare import Tariff, fit_tariff
from hailgrid.models.features import hour_class
from hailgrid.workspace import materialize

# A trip is an anomaly when the absolute robust z-score of any signal exceeds this value.
ANOMALY_THRESHOLD = 5.0

# The (low, high) outlier reasons for each signal, in priority order. The first anomalous signal is
# reported because it can distort later ones: a faulty clock also makes the fare look wrong.
REASONS = {
    "speed": ("too_slow", "too_fast"),
    "detour": ("distance_too_short", "detour"),
    "fare": ("undercharged", "overcharged"),
    "extras": ("total_too_low", "total_too_high"),
}

# Prior strength: the trip count at which the context and global baselines have equal weight.
_PRIOR_TRIPS = 25
_ANY_CONTEXT = -1
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.05
# Zero and negative readings are clamped to this value, so their logs are extreme but finite.
_MIN_READING = 1e-3
# Added to both distances of the detour signal, since position noise dominates very short trips.
_DETOUR_SLACK_MILES = 0.5


@dataclass(frozen=True)
class TripBaselines:
    """The fitted tariff and the baseline (median, spread) for each signal and context."""

    tariff: Tariff | None
    norms: dict[str, dict[int, tuple[float, float]]]

    def deviation(self, signal: str) -> Column:
        """Return the signal's robust z-score, or null if it has no fitted baseline."""
        if not self.norms[signal]:
            return F.lit(None).cast("double")
        entries = (
            f"{c}, array({m!r}D, {s!r}D)" for c, (m, s) in self.norms[signal].items()
        )
        by_context = F.expr(f"map({', '.join(entries)})")
        baseline = F.coalesce(
            by_context[F.col(f"{signal}_context")], by_context[_ANY_CONTEXT]
        )
        return (F.col(signal) - baseline[0]) / baseline[1]


def fit_baselines(history: DataFrame) -> TripBaselines:
    """Fit baselines on the usable trips. The result has at most 49 contexts per signal."""
    usable = history.filter(is_usable()).drop("pickup_geohash", "dropoff_geohash")
    usable = materialize(usable, "usable-history")
    tariff, _ = fit_tariff(usable)
    stack_args = ", ".join(
        f"'{signal}', {context}, {signal}"
        for signal in REASONS
        for context in (f"{signal}_context", _ANY_CONTEXT)
    )
    quartiles = (
        _with_signals(usable, tariff)
        .selectExpr(
            f"stack({2 * len(REASONS)}, {stack_args}) AS (signal, context, value)"
        )
        .dropna()
        .groupBy("signal", "context")
        .agg(F.percentile_approx("value", [0.25, 0.5, 0.75], 1000), F.count("*"))
    )
    stats = {(signal, context): rest for signal, context, *rest in quartiles.collect()}
    baselines = {signal: {} for signal in REASONS}
    for (signal, context), (context_quartiles, trip_count) in stats.items():
        global_quartiles, _ = stats[signal, _ANY_CONTEXT]
        q1, median, q3 = np.average(
            [context_quartiles, global_quartiles], 0, [trip_count, _PRIOR_TRIPS]
        ).tolist()
        baselines[signal][context] = (median, max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD))
    return TripBaselines(tariff, baselines)


def score_trips(baselines: TripBaselines, trips: DataFrame) -> DataFrame:
    """Return each record's `anomaly_score`, `reason` (if anomalous) and per-signal deviations.

    The score is the largest absolute deviation of any signal, or null if none can be computed.
    """
    deviations = {
        f"{signal}_deviation": baselines.deviation(signal) for signal in REASONS
    }
    reason = F.coalesce(
        *(
            F.when(F.col(name) < -ANOMALY_THRESHOLD, low).when(
                F.col(name) > ANOMALY_THRESHOLD, high
            )
            for name, (low, high) in zip(deviations, REASONS.values())
        )
    )
    return (
        _with_signals(trips, baselines.tariff)
        .withColumns(deviations)
        .select(
            "record_id",
            F.greatest(*map(F.abs, deviations)).alias("anomaly_score"),
            reason.isNotNull().alias("is_anomaly"),
            reason.alias("reason"),
            *deviations,
        )
    )


def _with_signals(trips: DataFrame, tariff: Tariff | None) -> DataFrame:
    """Add each signal and its `<signal>_context`: hour class for speed, else a distance bucket."""
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    direct_miles = F.when(
        is_valid_position(*PICKUP) & is_valid_position(*DROPOFF), straight_line_miles()
    )
    distance_bucket = F.least(F.log2(F.abs(miles) + 1), F.lit(5)).cast("int")
    return trips.withColumns(
        {
            "speed": _log_ratio(miles, F.col("duration_ms") / HOUR),
            "speed_context": hour_class("pickup_epoch"),
            "detour": _log_ratio(
                miles + _DETOUR_SLACK_MILES, direct_miles + _DETOUR_SLACK_MILES
            ),
            "detour_context": distance_bucket,
            "fare": _log_ratio(fare, tariff.fare() if tariff else miles),
            "fare_context": distance_bucket,
            "extras": _log_ratio(F.col("total_amount"), fare),
            "extras_context": distance_bucket,
        }
    )


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    def clamped_log(value: Column) -> Column:
        return F.log(F.when(value < _MIN_READING, _MIN_READING).otherwise(value))

    return clamped_log(numerator) - clamped_log(denominator)
