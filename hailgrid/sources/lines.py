"""Read text files in parallel while tracking their line order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailgrid.workspace import materialize


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read each `line_text` with a global, zero-based `line_number`, taking files in name order.

    The lines are materialized. `transform` may first replace `line_text` with other columns.

    The scan assigns consecutive IDs within each file split. Offsetting them by the line counts of
    the preceding splits makes them global, so only one row per split needs to be sorted.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_serial"),
    )
    split_keys = ["_file", "_split"]
    # Splits depend on the current cluster size, so both sides of the join must use the same scan.
    lines_df = materialize(transform(raw_df), "lines")
    preceding_splits = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lines_before = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("_serial").alias("first_serial"))
        .select(*split_keys, (lines_before - F.col("first_serial")).alias("_shift"))
    )
    return (
        lines_df.join(materialize(offsets_df, "line-shifts"), split_keys)
        .withColumn("line_number", F.col("_serial") + F.col("_shift"))
        .drop(*split_keys, "_serial", "_shift")
    )
