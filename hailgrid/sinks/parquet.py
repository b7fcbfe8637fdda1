"""Full and per-partition overwrites of plain Parquet tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the whole table."""
    _overwrite(_rebalance(rows, partition_by), path, partition_by, "static")


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    copy_partitions(_rebalance(rows, partition_by), path, *partition_by)


def replace_named_partitions(
    rows: DataFrame, path: str, partition_column: str, days: Collection[date]
) -> None:
    """Overwrite exactly the partitions for `days`, emptying any that have no data in `rows`."""
    rows = rows.filter(F.col(partition_column).isin(list(days))).persist()
    try:
        replace_partitions(rows, path, partition_column)
        written_days = {
            day for (day,) in rows.select(partition_column).distinct().collect()
        }
    finally:
        rows.unpersist()
    for day in set(days) - written_days:
        write_table(
            rows.drop(partition_column).limit(0), f"{path}/{partition_column}={day}"
        )


def copy_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Like `replace_partitions` without the shuffle, for a source with the same partitioning."""
    _overwrite(rows, path, partition_by, "dynamic")


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a possibly empty table using the schema and column order of `rows`."""
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in rows.columns)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*quoted_columns)
    )


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the whole table and read it back."""
    write_table(rows, path, *partition_by)
    return read_with_schema_of(rows, path)


def write_compact(rows: DataFrame, path: str) -> DataFrame:
    """Like `write_and_read`, but use zstd compression to trade some speed for smaller files."""
    rows.write.parquet(path, mode="overwrite", compression="zstd")
    return read_with_schema_of(rows, path)


def _rebalance(rows: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _overwrite(
    rows: DataFrame, path: str, partition_by: tuple[str, ...], mode: str
) -> None:
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", mode
    )
    writer.parquet(path, mode="overwrite")
