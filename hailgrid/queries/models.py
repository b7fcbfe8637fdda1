"""Model jobs with a time-based split: each trains on earlier data and scores later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.clock import midnight_ms
from hailgrid.models import anomalies, demand, duration, fare, surge_risk
from hailgrid.sources.tables import TableReader

FORECAST_WEEK_START = date(2024, 3, 11)
FIRST_SCORED_SURGE_DAY = date(2024, 3, 25)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tariff model on exported trips and evaluate its error on live trips."""
    tables = TableReader(spark, data_dir)
    return fare.evaluate_tariff(tables.trip_history(), tables.trips())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live trip's duration as predicted at pickup, along with its actual duration."""
    tables = TableReader(spark, data_dir)
    return duration.evaluate_durations(tables.trip_history(), tables.trips())


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per cell for one week."""
    tables = TableReader(spark, data_dir)
    return demand.forecast_pickups(
        tables.trip_history(), midnight_ms(FORECAST_WEEK_START)
    )


def surge_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted shortage risk and actual outcome for each held-out surge bucket."""
    tables = TableReader(spark, data_dir)
    return surge_risk.score_risk(
        tables.surge_pairs(), midnight_ms(FIRST_SCORED_SURGE_DAY)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live trips for meter faults, detours and fraud using baselines from exported trips."""
    tables = TableReader(spark, data_dir)
    return anomalies.score_trips(
        anomalies.fit_baselines(tables.trip_history()), tables.trips()
    )
