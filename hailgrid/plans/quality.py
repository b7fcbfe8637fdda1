"""Data quality jobs: cast failures, rejected records, schema drift, late data and arrival gaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MINUTE, SECOND, bucket_start, utc_date
from hailgrid.functions.geo import has_gps_fix, coordinates_in_range
from hailgrid.functions.parsing import parse_epoch_ms, parse_number
from hailgrid.functions.payloads import json_type, strip_string_tag, with_json_members
from hailgrid.functions.trips import DROPOFF, PICKUP, has_duration
from hailgrid.operators.ordered import max_before, ordered_scan
from hailgrid.operators.percentiles import exact_percentiles
from hailgrid.plans.loads import BATCH_MS
from hailgrid.sinks.parquet import write_and_read, write_table
from hailgrid.sources.exports import (
    TRIP_AMOUNTS,
    TRIP_COORDINATES,
    TRIP_TIMES,
    WEATHER_MEASUREMENTS,
)
from hailgrid.sources.topics import ALL_TOPICS, TRIPS
from hailgrid.workspace import materialize

LATENESS_ALLOWANCES = {"late_5s": 5 * SECOND, "late_1m": MINUTE, "late_1h": HOUR}
LAG_QUANTILES = {"p95_lag_ms": 0.95, "p99_lag_ms": 0.99, "p999_lag_ms": 0.999}


def cast_report(trip_export: DataFrame, weather_export: DataFrame) -> DataFrame:
    """Report null, unparseable and parseable counts and the value range per typed CSV column."""
    trip_values = {
        name: parse_epoch_ms(F.col(name)).cast("double") for name in TRIP_TIMES
    }
    trip_values |= {
        name: parse_number(F.col(name)) for name in (*TRIP_COORDINATES, *TRIP_AMOUNTS)
    }
    weather_values = {name: parse_number(F.col(name)) for name in WEATHER_MEASUREMENTS}
    return _profile_columns(trip_export, "trip_csv", trip_values).union(
        _profile_columns(weather_export, "weather_csv", weather_values)
    )


def _profile_columns(
    export: DataFrame, table_name: str, values: Mapping[str, Column]
) -> DataFrame:
    """Profile all columns in one pass, then unpivot the result to one row per column."""
    profiles = ", ".join(f"""named_struct(
            'column_name', '{name}',
            'null_rows', count(*) - count({name}),
            'unreadable_rows', count({name}) - count({name}_value),
            'readable_rows', count({name}_value),
            'min_value', min({name}_value),
            'max_value', max({name}_value))""" for name in values)
    return (
        export.withColumns({f"{name}_value": value for name, value in values.items()})
        .selectExpr(f"array({profiles}) AS profiles")
        .select(F.lit(table_name).alias("table_name"), F.inline("profiles"))
    )


def decode_trips(trips: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed trip table, copy malformed records to the quarantine, and return the table.

    The stored table keeps the raw payload of malformed records only, so both outputs come from a
    single pass over the input.
    """
    typed = trips.select(
        "record_id",
        "record_ts",
        "malformed",
        *TRIPS.field_names,
        F.when(F.col("malformed"), F.col("payload")).alias("payload"),
    )
    stored = write_and_read(typed, table_path)
    malformed = stored.filter("malformed").select("record_id", "record_ts", "payload")
    write_table(malformed, quarantine_path)
    return stored.drop("payload")


def reject_report(trips: DataFrame, quarantine_path: str) -> DataFrame:
    """Count daily trip records by the first validation rule they fail, and quarantine rejects."""

    def fails(rule: Column) -> Column:
        return ~rule.eqNullSafe(True)

    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(fails(has_duration()), "bad_duration")
        .when(fails(has_gps_fix(*PICKUP)), "no_pickup_fix")
        .when(fails(has_gps_fix(*DROPOFF)), "no_dropoff_fix")
        .when(fails(coordinates_in_range(*DROPOFF)), "kept_without_cell")
        .otherwise("kept")
    )
    is_dropped = ~F.col("outcome").startswith("kept")
    dropped = F.when(is_dropped, F.struct("record_id", "record_ts", "payload"))
    outcomes = materialize(
        trips.withColumn("outcome", outcome).select(
            utc_date("record_ts").alias("record_day"),
            "outcome",
            dropped.alias("dropped"),
        ),
        "outcomes",
    )
    rejects = outcomes.filter(is_dropped).selectExpr("dropped.*", "outcome AS reason")
    write_table(rejects, quarantine_path)
    daily_total = F.sum("records").over(Window.partitionBy("record_day"))
    return (
        outcomes.groupBy("record_day", "outcome")
        .agg(F.count("*").alias("records"))
        .withColumn("share", F.col("records") / daily_total)
    )


def field_audit(records: DataFrame) -> DataFrame:
    """Count the field names and JSON types in each `topic` to detect schema drift."""
    declared = [
        f"{topic.name}.{name}" for topic in ALL_TOPICS for name in topic.field_names
    ]
    field_type = F.when(F.col("key").isNull(), "malformed").otherwise(
        json_type(F.col("value"))
    )
    return (
        with_json_members(records, "payload")
        .select(
            "topic",
            "record_id",
            F.isnull("members").alias("bad"),
            F.explode_outer("members"),
        )
        .filter("bad OR key IS NOT NULL")
        .groupBy("topic", "key", field_type.alias("json_type"))
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
        .withColumn("field_name", strip_string_tag(F.col("key")))
        .withColumn("declared", F.concat_ws(".", "topic", "field_name").isin(declared))
        .select(
            "topic", "field_name", "json_type", "declared", "records", "first_record_id"
        )
    )


def _compute_lags(records: DataFrame) -> DataFrame:
    """Compute each record's `lag_ms` behind the max event time of its topic's earlier batches."""
    batch_keys = ["topic", "batch_start"]
    batched = records.select(
        "topic",
        bucket_start(F.unix_millis("arrival_time"), BATCH_MS).alias("batch_start"),
        F.unix_millis("record_time").alias("record_ts"),
    )
    max_times = batched.groupBy(*batch_keys).agg(F.max("record_ts").alias("newest"))
    watermarks = ordered_scan(
        max_times, ["topic"], ["batch_start"], frontier=max_before("newest")
    )
    lag = F.greatest(F.col("frontier") - F.col("record_ts"), F.lit(0)).alias("lag_ms")
    return batched.join(materialize(watermarks, "frontiers"), batch_keys).select(
        *batch_keys, lag
    )


def lateness_audit(records: DataFrame) -> DataFrame:
    """Count the records that each lateness threshold would drop, per `topic` and arrival day."""
    lag = F.col("lag_ms")
    return (
        _compute_lags(records)
        .groupBy("topic", utc_date("batch_start").alias("arrival_day"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(lag > limit).alias(name)
                for name, limit in LATENESS_ALLOWANCES.items()
            ),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def lag_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact lag percentiles per `topic`.

    Each percentile is the allowed lateness needed to retain that share of the records.
    """
    percentiles = exact_percentiles(
        _compute_lags(records), ["topic"], "lag_ms", LAG_QUANTILES, interpolate=False
    )
    return percentiles.withColumnRenamed("size", "records")


def find_longest_arrival_gaps(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the `top_n` longest gaps between consecutive arrivals in each `topic`."""
    arrivals = records.select("topic", F.unix_millis("arrival_time").alias("end_ts"))
    hour = bucket_start("end_ts", HOUR)
    # Window partitions are bounded: an hour has at most 3.6 million distinct arrival times.
    hour_window = Window.partitionBy("topic", hour).orderBy("end_ts")
    within_hours = arrivals.distinct().withColumn(
        "start_ts", F.lag("end_ts").over(hour_window)
    )
    between_hours = (
        arrivals.groupBy("topic", hour)
        .agg(F.min("end_ts").alias("first"), F.max("end_ts").alias("last"))
        .select(
            "topic",
            "first",
            F.lag("last").over(Window.partitionBy("topic").orderBy("first")),
        )
    )
    rank_window = Window.partitionBy("topic").orderBy(F.desc("silence_ms"), "start_ts")
    return (
        within_hours.union(between_hours)
        .filter(F.col("start_ts").isNotNull())
        .withColumn("silence_ms", F.col("end_ts") - F.col("start_ts"))
        # Spark applies the rank limit in every task before the shuffle.
        .withColumn("silence_rank", F.row_number().over(rank_window))
        .filter(F.col("silence_rank") <= top_n)
        .select("topic", "silence_rank", "start_ts", "end_ts", "silence_ms")
    )
