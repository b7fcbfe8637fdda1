"""Data quality audits for the topics and exports."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import quality
from hailgrid.sources.tables import TableReader
from hailgrid.workspace import resolve_output_folder


def csv_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each CSV column that would become null when cast."""
    tables = TableReader(spark, data_dir)
    return quality.cast_report(tables.trip_export(), tables.weather_export())


def trip_payload_decode(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Decode trip records into a typed table and copy malformed payloads to quarantine."""
    trips = TableReader(spark, data_dir).trips()
    output_dir = resolve_output_folder(spark, keep, "decoded")
    return quality.decode_trips(
        trips, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def trip_reject_report(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Summarise each day's trip records by the validation rule that accepts or rejects them."""
    trips = TableReader(spark, data_dir).trips()
    return quality.reject_report(
        trips, resolve_output_folder(spark, keep, "quarantine")
    )


def topic_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's observed field names and JSON types with its declared schema."""
    return quality.field_audit(TableReader(spark, data_dir).records_of_topics())


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a watermark delay of 5 seconds, 1 minute or 1 hour would drop."""
    return quality.lateness_audit(TableReader(spark, data_dir).records_of_topics())


def topic_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark delay each topic needs to retain 95%, 99% or 99.9% of its records."""
    return quality.lag_percentiles(TableReader(spark, data_dir).records_of_topics())


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 longest gaps between record arrivals for each topic."""
    return quality.find_longest_arrival_gaps(
        TableReader(spark, data_dir).records_of_topics()
    )
