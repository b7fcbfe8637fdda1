"""Predict the probability that requests will outnumber drivers in a cell in the next 10 seconds.

The model is a logistic regression on the hour class and the cell's activity in the previous minute.
All features have low cardinality, so training rows are first aggregated into a bounded table of
weighted feature combinations. The cost of a solver iteration is then independent of data size.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MINUTE
from hailgrid.models.features import HOUR_CLASSES, hour_class, one_hot
from hailgrid.operators.intervals import assign_time_blocks
from hailgrid.plans import surge
from hailgrid.workspace import materialize

LOOKBACK_MS = MINUTE
# Fallback prediction when there is no training data.
DEFAULT_RISK = 0.5

# Shortages and surpluses are clipped to this many drivers.
_SHORTAGE_LEVELS = 3
_FEATURE_COLUMNS = ("hour_class", "last_level", "active_buckets", "short_buckets")
_L2_REG_PARAM = 1e-3


def score_risk(pairs: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on the buckets that start before the cutoff and predict `risk` for the rest."""
    features_df = materialize(
        _add_label_and_features(surge.cell_counts(pairs)), "situations"
    )
    is_training = F.col("reporting_ts") - surge.BUCKET_MS < cutoff_ms
    train_df = materialize(
        features_df.filter(is_training)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.avg(F.col("is_short").cast("double")).alias("label"),
            F.count("*").alias("weight"),
        ),
        "examples",
    )
    test_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        scored = test_df.withColumn("risk", F.lit(DEFAULT_RISK))
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            predictionCol="risk",
            regParam=_L2_REG_PARAM,
            tol=1e-3,
        )
        model = estimator.fit(train_df.withColumn("features", _build_feature_vector()))
        scored = model.transform(
            test_df.withColumn("features", _build_feature_vector())
        )
    return scored.select("reporting_ts", "geohash", "is_short", "risk")


def _add_label_and_features(counts: DataFrame) -> DataFrame:
    """Add the `is_short` label and point-in-time features as of the start of each bucket."""
    cell_window = Window.partitionBy("geohash", "block").orderBy("reporting_ts")
    prev_bucket_window = cell_window.rangeBetween(-surge.BUCKET_MS, -surge.BUCKET_MS)
    lookback_window = cell_window.rangeBetween(-LOOKBACK_MS, -surge.BUCKET_MS)
    # Levels start at 1; 0 is reserved for a bucket with no records.
    shortage_level = F.expr(
        f"int(least(greatest(num_requests - num_drivers, -{_SHORTAGE_LEVELS}), {_SHORTAGE_LEVELS}))"
        f" + {_SHORTAGE_LEVELS + 1}"
    )
    has_shortage = F.col("num_requests") > F.col("num_drivers")
    return (
        assign_time_blocks(counts, "reporting_ts", HOUR, LOOKBACK_MS)
        .withColumns(
            {
                "is_short": has_shortage,
                "hour_class": hour_class(F.col("reporting_ts") - surge.BUCKET_MS),
                "last_level": F.zeroifnull(
                    F.max(shortage_level).over(prev_bucket_window)
                ),
                "active_buckets": F.count("*").over(lookback_window),
                "short_buckets": F.count_if(has_shortage).over(lookback_window),
            }
        )
        .filter("is_own")
        .select("reporting_ts", "geohash", "is_short", *_FEATURE_COLUMNS)
    )


def _build_feature_vector() -> Column:
    return array_to_vector(
        F.concat(
            one_hot(F.col("hour_class"), HOUR_CLASSES),
            one_hot(F.col("last_level"), 2 * _SHORTAGE_LEVELS + 2),
            F.array("active_buckets", "short_buckets").cast("array<double>"),
        )
    )
