"""Tests for model accuracy on held-out data and for target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, HOUR, midnight_ms
from hailgrid.functions.trips import DROPOFF, PICKUP, is_usable
from hailgrid.models import anomalies, demand, duration, surge_risk
from hailgrid.queries import models
from hailgrid.sources.events import add_trip_columns
from hailgrid.sources.tables import TableReader
from tests.building import (
    MIDNIGHT_MS,
    exported,
    make_pair,
    make_record,
    trip,
    write_data,
)
from tests.comparing import collect_sorted_rows, select_rows

FORECAST_START = midnight_ms(date(2024, 3, 11))
SCORING_START = midnight_ms(date(2024, 3, 25))


def test_fare_model_matches_least_squares_solution(spark, data_dir):
    query = """SELECT 1, trip_distance, hours * 60, fare_amount FROM {}
        WHERE is_usable AND fare_amount > 0"""
    train, test = (
        np.array(select_rows(query.format(table), data_dir))
        for table in ("exported_trips", "live_trips")
    )
    coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
    rmse = np.sqrt(np.mean(np.square(test[:, :3] @ coefficients - test[:, 3])))
    expected = pytest.approx((*coefficients, len(train), len(test), rmse), rel=1e-9)
    assert collect_sorted_rows(models.fare_model(spark, data_dir)) == [expected]


@pytest.mark.parametrize(
    "rides",
    [
        [(0.1, 3), (0.1, 7), (0.1, 9)],
        [(0.1, 1), (0.3, 3), (0.7, 7)],
        [(1, 2), (3, 9), (1, 2)],
    ],
)
def test_fare_coefficients_are_null_for_rank_deficient_data(spark, tmp_path, rides):
    history = [
        exported(trip(trip_distance=miles, minutes=minutes)) for miles, minutes in rides
    ]
    data_dir = write_data(
        tmp_path, trip_csv=history, trip_topic=[make_record(1, 0, trip())]
    )
    assert collect_sorted_rows(models.fare_model(spark, data_dir)) == [
        (None, None, None, 3, 1, None)
    ]


@pytest.mark.parametrize("constant", [{"trip_distance": 1.7}, {"minutes": 1.7}])
def test_fare_coefficients_are_null_when_feature_is_constant_across_files(
    spark, tmp_path, constant
):
    rides = [
        {"trip_distance": n / 9, "minutes": 3 + n, "fare_amount": n}
        for n in range(1, 36)
    ]
    data_dir = write_data(
        tmp_path, trip_csv=[exported(trip(**r | constant)) for r in rides]
    )
    assert collect_sorted_rows(models.fare_model(spark, data_dir)) == [
        (None, None, None, 35, 0, None)
    ]


def test_duration_model_outperforms_median_baseline(spark, sample_data):
    query = "SELECT median(hours * 60) FROM exported_trips WHERE is_usable"
    ((median,),) = select_rows(query, sample_data)
    ids, actual, predicted = np.array(
        collect_sorted_rows(models.trip_duration_model(spark, sample_data))
    ).T
    usable_rows = select_rows(
        "SELECT record_id FROM live_trips WHERE is_usable", sample_data
    )
    assert list(ids) == sorted(record_id for (record_id,) in usable_rows)
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(median - actual).mean()


def test_duration_model_uses_only_features_known_at_pickup(spark, awkward_data):
    tables = TableReader(spark, awkward_data)
    feature_cols = [
        c for c in tables.trips().columns if c == "pickup_epoch" or c.endswith("itude")
    ]
    model = duration.fit_duration_model(tables.trip_history())
    predictions = model.predict(
        tables.trips().where(is_usable()).select(*feature_cols)
    ).collect()
    assert all(0 < row.predicted_minutes < 181 for row in predictions)


def test_models_handle_single_training_example(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        trip_csv=[exported(trip())],
        trip_topic=[make_record(1, 0, trip())],
        surge_topic=[make_record(n, n, make_pair("a", "B1", "D1")) for n in (-1, 0)],
    )
    assert collect_sorted_rows(models.trip_duration_model(spark, data_dir)) == [
        (1, 6.0, pytest.approx(6.0))
    ]
    (prediction,) = models.surge_risk_model(spark, data_dir).collect()
    assert 0 <= prediction.risk <= 0.5


def test_forecast_outperforms_mean_baseline(spark, large_data):
    query = "SELECT pickup_geohash, pickup_epoch FROM exported_trips WHERE is_valid"
    pickups = pd.DataFrame(
        select_rows(query, large_data), columns=["cell", "time"]
    ).dropna()
    training = pickups[pickups.time < FORECAST_START]
    hourly_means = (
        training[training.time >= FORECAST_START - 21 * DAY].cell.value_counts() / 504
    )
    forecast = models.demand_forecast(spark, large_data).toArrow().to_pandas()
    forecast = forecast.set_index(["geohash", "hour_ts"]).sort_index()
    hours = range(FORECAST_START, FORECAST_START + 7 * DAY, HOUR)
    assert forecast.index.equals(
        pd.MultiIndex.from_product([sorted(set(training.cell)), hours])
    )
    counts = pickups.groupby(["cell", pickups.time // HOUR * HOUR]).size()
    actual = counts.reindex(forecast.index, fill_value=0).to_numpy()
    assert (forecast.actual_pickups == actual).all() and (
        forecast.predicted_pickups >= 0
    ).all()
    baseline = hourly_means.reindex(
        forecast.index.get_level_values(0), fill_value=0
    ).to_numpy()
    assert (
        np.square(forecast.predicted_pickups - actual).sum()
        < np.square(baseline - actual).sum()
    )


def test_future_pickups_do_not_leak_into_forecast(spark, awkward_data):
    history_df = TableReader(spark, awkward_data).trip_history()
    with_future, without_future = (
        collect_sorted_rows(
            demand.forecast_pickups(trips_df, FORECAST_START).drop("actual_pickups")
        )
        for trips_df in (
            history_df,
            history_df.where(F.col("pickup_epoch") < FORECAST_START),
        )
    )
    assert with_future == without_future != []


def make_pickups_df(spark, pickup_times, cell_indices):
    """Build trips with the given pickup times and cells, indexed from south to north."""
    pickups_df = spark.createDataFrame(
        pa.table({"time": pickup_times, "cell": cell_indices})
    ).repartition(4)
    defaults = {name: F.lit(value) for name, value in trip().items()}
    overrides = {
        "pickup_epoch": F.col("time"),
        "dropoff_epoch": F.col("time") + 1,
        "pickup_latitude": 45 + F.col("cell") / 100,
    }
    return add_trip_columns(pickups_df.withColumns(defaults | overrides))


def weekly_totals(forecast_df) -> list[float]:
    return [
        total
        for _, total in collect_sorted_rows(
            forecast_df.groupBy("geohash").sum("predicted_pickups")
        )
    ]


def test_forecast_downweights_old_pickups_without_dropping_them(spark):
    last_week_times = np.arange(-168, 0) * HOUR + FORECAST_START
    old_df = make_pickups_df(spark, last_week_times - 700 * DAY, [0] * 168)
    assert weekly_totals(demand.forecast_pickups(old_df, FORECAST_START)) == [
        pytest.approx(168)
    ]
    combined_df = old_df.union(make_pickups_df(spark, last_week_times, [1] * 168))
    old_total, recent_total = weekly_totals(
        demand.forecast_pickups(combined_df, FORECAST_START)
    )
    assert (
        0 < old_total < recent_total / 10
        and old_total + recent_total == pytest.approx(168)
    )


def test_forecast_is_robust_to_sparse_days(spark):
    regular_times = np.repeat(np.arange(-504, 0) * HOUR + FORECAST_START, 20)
    misdated_times = FORECAST_START - np.arange(22, 90) * DAY
    times = np.concatenate((regular_times, misdated_times))
    forecast_df = demand.forecast_pickups(
        make_pickups_df(spark, times, times * 0), FORECAST_START
    )
    assert 0.95 * 168 * 20 < weekly_totals(forecast_df)[0] < 168 * 20


def test_forecast_substantially_outperforms_mean_baseline_at_high_volume(spark):
    rng = np.random.default_rng(5)
    hours = np.arange(-504, 168)
    peak_hours = rng.choice([8, 13, 18], (100, 1))
    base_rates = rng.lognormal(0, 1, (100, 1))
    seasonality = 1 + 0.7 * np.cos((hours - peak_hours) * np.pi / 12)
    rates = base_rates * seasonality * rng.gamma(10, 0.1, seasonality.shape)
    counts = rng.poisson(rates * 205_000 / rates[:, :504].sum())
    cell_indices, hour_indices = (
        np.repeat(index.ravel(), counts.ravel()) for index in np.indices(counts.shape)
    )
    trips_df = make_pickups_df(
        spark, FORECAST_START + hours[hour_indices] * HOUR, cell_indices
    )
    squared_error_df = demand.forecast_pickups(trips_df, FORECAST_START).selectExpr(
        "sum(pow(predicted_pickups - actual_pickups, 2))"
    )
    baseline = counts[:, :504].mean(axis=1, keepdims=True)
    assert counts[:, :504].sum() >= 200_000
    assert (
        squared_error_df.first()[0] < 0.7 * np.square(counts[:, 504:] - baseline).sum()
    )


def test_surge_risk_ranks_driver_shortage_buckets_higher(spark, large_data):
    scored = models.surge_risk_model(spark, large_data).toArrow().to_pandas()
    query = f"""SELECT reporting_ts, geohash, num_requests > num_drivers FROM cell_surge
        WHERE reporting_ts > {SCORING_START}"""
    outcomes = sorted(scored.drop(columns="risk").itertuples(index=False, name=None))
    assert outcomes == sorted(select_rows(query, large_data))
    assert scored.risk.between(0, 1).all()
    num_positive = scored.is_short.sum()
    num_negative = (~scored.is_short).sum()
    u_statistic = (
        scored.risk.rank()[scored.is_short].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) >= 0.7


def test_current_bucket_records_do_not_leak_into_surge_risk(spark, awkward_data):
    pairs_df = TableReader(spark, awkward_data).surge_pairs()
    masked_driver_id = F.when(F.col("record_ts") < SCORING_START, F.col("driver_id"))
    original, altered = (
        dict(
            surge_risk.score_risk(df, SCORING_START)
            .where(F.col("reporting_ts") == SCORING_START + 10_000)
            .select("geohash", "risk")
            .collect()
        )
        for df in (pairs_df, pairs_df.withColumn("driver_id", masked_driver_id))
    )
    assert original and altered == pytest.approx(original)


def test_injected_anomalies_are_detected_with_correct_reason(spark, sample_data):
    tables = TableReader(spark, sample_data)
    baselines = anomalies.fit_baselines(tables.trip_history())
    trips_df = tables.trips().where(is_usable() & (F.col("trip_distance") > 1))
    # Synthetic anomalies, keyed by expected reason.
    overrides_by_reason = {
        None: {},
        "overcharged": {
            name: F.col(name) * 4 for name in ("fare_amount", "total_amount")
        },
        "total_too_high": {"total_amount": F.col("total_amount") * 3},
        "detour": dict(zip(DROPOFF, map(F.col, PICKUP))),
        "too_fast": {"duration_ms": F.col("duration_ms") / 20},
    }
    for reason, overrides in overrides_by_reason.items():
        scored = anomalies.score_trips(
            baselines, trips_df.withColumns(overrides)
        ).collect()
        assert np.mean([row.reason == reason for row in scored]) > 0.9, reason


def test_context_baseline_is_stable_when_one_trip_is_added(spark, tmp_path):
    normal_trips = [trip(minutes=5 + n % 3) for n in range(400)]
    slow_trips = [
        trip(minutes=20, pickup_epoch=MIDNIGHT_MS + HOUR + n * 1000) for n in range(50)
    ]
    data_dir = write_data(tmp_path, trip_csv=map(exported, normal_trips + slow_trips))

    def fit_speed_median(num_slow_trips: int) -> float:
        is_before_cutoff = (
            F.col("pickup_epoch") < MIDNIGHT_MS + HOUR + num_slow_trips * 1000
        )
        baselines = anomalies.fit_baselines(
            TableReader(spark, data_dir).trip_history().where(is_before_cutoff)
        )
        return baselines.norms["speed"][1][0]

    median_at_2, median_at_49, median_at_50 = map(fit_speed_median, (2, 49, 50))
    assert 0 < median_at_49 - median_at_50 < 0.02 * (median_at_2 - median_at_50)


def test_every_record_has_finite_or_null_anomaly_score(spark, awkward_data):
    scored = models.trip_anomaly_scores(spark, awkward_data).collect()
    assert len(scored) == len(
        select_rows("SELECT record_id FROM trip_topic", awkward_data)
    )
    assert all(
        row.anomaly_score is None or np.isfinite(row.anomaly_score) for row in scored
    )
    assert all(row.is_anomaly == (row.reason is not None) for row in scored)
