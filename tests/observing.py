"""Test helpers for overriding Spark settings and inspecting output files and query metrics."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def list_data_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@contextmanager
def table_sizes() -> Iterator[list[int]]:
    """Yield a list that records the row count of each Parquet table written in this context."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        row_counts.append(count_parquet_rows(list_data_files(path)))

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        yield row_counts


def count_files_scanned(df: DataFrame) -> int:
    """Collect `df` and count the files scanned. The plan must be a single scan with filters."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Collect `df` and sum a metric, such as `dataSize`, over the shuffles in its plan."""

    def sum_subtree(node) -> int:
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return sum_subtree(df._jdf.queryExecution().executedPlan())
