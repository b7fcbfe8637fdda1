"""Uncompressed JSON Lines datasets that are globally sorted across files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.session import shuffle_partitions

# Spark pads part file numbers to five digits; beyond that, name order no longer matches row order.
_MAX_FILES = 100_000


def write_ordered_json(
    df: DataFrame, path: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Overwrite `path` with `df`, sorted ascending with nulls first, and read it back.

    The output is range-partitioned, so reading the files in name order yields sorted rows.
    `df` must derive from a file scan without a shuffle, so that task retries are deterministic.
    """
    spark = df.sparkSession
    # Salt with a hash of the row's input position so that a skewed sort key can span several files.
    salted_df = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
    if shuffle_partitions(spark) > _MAX_FILES:
        partitioned_df = salted_df.repartitionByRange(_MAX_FILES, *sort_columns, "_tie")
    else:
        partitioned_df = salted_df.repartitionByRange(*sort_columns, "_tie")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_columns).drop("_tie")
    # Write nulls explicitly so that a replay finds every key field on every line.
    sorted_df.write.json(
        path, mode="overwrite", compression="none", ignoreNullFields=False
    )
    return spark.read.schema(df.schema).json(path)
