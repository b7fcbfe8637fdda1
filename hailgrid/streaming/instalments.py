"""Incremental replay of stored topic logs into a stream."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from hailgrid.sinks.parquet import write_table
from hailgrid.sources.brokers import FolderBroker
from hailgrid.workspace import SharedPath


class IncrementalFeed:
    """Stages records in numbered batches and publishes them to `broker` one batch at a time.

    All state is stored in `folder`, so a new instance on the same folder resumes where the
    previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.broker = FolderBroker(spark, f"{folder}/delivered")
        self._spark = spark
        self._waiting = SharedPath(spark, f"{folder}/waiting")

    def prepare(self, records: DataFrame, batch_number: Column) -> None:
        """Stage records partitioned by batch number and their `topic` column, if not yet staged."""
        marker = self._waiting / "_prepared"
        if not marker.exists():
            numbered_records = records.withColumn("instalment", batch_number)
            write_table(numbered_records, str(self._waiting), "instalment", "topic")
            marker.touch()

    def deliveries(self) -> Iterator[int]:
        """Publish the next staged batch on each iteration and yield its number."""
        for number in self._waiting.numbers("instalment"):
            batch_dir = self._waiting / f"instalment={number}"
            partitions = batch_dir.names()
            for partition in partitions:
                topic_path = self.broker.path(partition.removeprefix("topic="))
                (batch_dir / partition).move_to(
                    SharedPath(self._spark, f"{topic_path}/{number}")
                )
            if partitions:
                yield number
