"""Base classes for streaming jobs: output folder, checkpointing, triggers and termination.

Most jobs must count arbitrarily late records. Spark's state would grow without bound, so they run
stateless queries and merge each batch into persisted tables. A `WatermarkedJob` may drop late
records, so it uses Spark's state store and relies on the watermark to keep state bounded.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailgrid.session import (
    CODEGEN_REUSE_SETTINGS,
    create_isolated_session,
    shuffle_partitions,
)
from hailgrid.sinks.tables import AppendTable, KeyedTable, MergeRule
from hailgrid.sources.brokers import Broker, FolderBroker
from hailgrid.sources.topics import Topic
from hailgrid.streaming.losses import fail_if_records_lost
from hailgrid.workspace import SharedPath

LATENESS_SECONDS = 5

_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.05
_MAX_TIMESTAMP_SQL = "TIMESTAMP_LTZ '9999-01-01 00:00:00Z'"

_Choice = TypeVar("_Choice")


class StreamJob(ABC):
    """A streaming query and its tables. Checkpoint and tables share `folder` and a lifecycle."""

    topics: tuple[Topic, ...]
    trigger_seconds = 30

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = self.stream_session = spark
        self.folder = folder
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def source(self, *records: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the records of each topic in `topics`."""

    @abstractmethod
    def writer(self, stream: DataFrame, broker: Broker) -> DataStreamWriter:
        """Configure the sink for the output of `source`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, broker: Broker, live: bool = False) -> StreamingQuery:
        """Start, or resume from the checkpoint. Unless `live`, stop at the end of the topic."""
        if live:
            return self.start_with(
                broker, processingTime=f"{self.trigger_seconds} seconds"
            )
        return self.start_with(broker, availableNow=True)

    def start_with(self, broker: Broker, **trigger: str | bool) -> StreamingQuery:
        self.check_for_losses(broker)
        subscriber = replace(broker, spark=self.stream_session)
        stream = self.source(
            *(subscriber.subscribe(topic.name) for topic in self.topics)
        )
        writer = self.writer(stream, broker).queryName(self.folder).outputMode("append")
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self._checkpoint)
            .start()
        )

    def catch_up(self, broker: Broker) -> None:
        """Process all currently available records. More may arrive later."""
        self.start(broker).awaitTermination()

    def run_to_end(self, broker: Broker) -> DataFrame:
        """Process topics that will receive no more records and return the final result."""
        self.catch_up(broker)
        return self.result()

    def check_for_losses(self, broker: Broker) -> None:
        """Fail if unread records were lost, ignoring any that expired before the first run."""
        if isinstance(broker, FolderBroker):
            names = [topic.name for topic in self.topics]
            start_publications = self.first_choice(
                "publications",
                lambda: {name: broker.earliest_publication(name) for name in names},
            )
            fail_if_records_lost(broker, self._checkpoint, start_publications)

    def first_choice(self, name: str, factory: Callable[[], _Choice]) -> _Choice:
        """Get or create a value persisted under `name`, so it stays the same across restarts."""
        file = SharedPath(self.spark, f"{self.folder}/_{name}.json")
        if not file.exists():
            file.write_new(json.dumps(factory()))
        return json.loads(file.text())


class TableJob(StreamJob):
    """A job that passes each micro-batch to `store` through `foreachBatch`."""

    def source(self, records: DataFrame) -> DataFrame:
        return records

    def writer(self, stream: DataFrame, broker: Broker) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.check_for_losses(broker)
            self.store(batch, batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `source`. Must be idempotent."""

    def append_table(
        self, name: str, schema: str, time_column: str | None
    ) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema, time_column)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: list[str],
        merge: MergeRule,
        time_column: str | None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, merge, time_column
        )


class WatermarkedJob(StreamJob):
    """A job that keeps rows in Spark's state store until the watermark passes them.

    The query runs in an isolated session that stores state off-heap in RocksDB, unless the
    caller's session already configures a state store provider.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Allowing multiple stateful operators makes Spark use the previous batch's watermark to
        # filter late records.
        settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
        if spark.conf.get(_STATE_PROVIDER_CONF, None) is None:
            settings |= _ROCKSDB_SETTINGS
        if spark.sparkContext.master.startswith("local"):
            # In local mode, having more state stores than cores only adds commit overhead.
            num_partitions = min(
                shuffle_partitions(spark), spark.sparkContext.defaultParallelism
            )
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        self.stream_session = create_isolated_session(
            spark, CODEGEN_REUSE_SETTINGS | settings
        )

    def with_watermark(self, events: DataFrame) -> DataFrame:
        """Add a watermark on `record_time` that `end_input` can advance past every record.

        Windowed aggregates never emit the sentinel row, because its window never closes.
        """
        sentinel = self.stream_session.readStream.schema(
            "record_time timestamp_ltz"
        ).parquet(f"{self.folder}/end-of-input/*.parquet")
        with_sentinel = events.unionByName(sentinel, allowMissingColumns=True)
        return with_sentinel.withWatermark("record_time", f"{LATENESS_SECONDS} seconds")

    def end_input(self) -> None:
        """Write the end-of-input sentinel so that all windows close. This cannot be undone."""
        folder = SharedPath(self.spark, f"{self.folder}/end-of-input")
        if not folder.matching("*.parquet"):
            sentinel = self.spark.range(1, numPartitions=1).select(
                F.expr(_MAX_TIMESTAMP_SQL).alias("record_time")
            )
            sentinel.write.mode("append").parquet(str(folder))

    def run_to_end(self, broker: Broker) -> DataFrame:
        # The sentinel may share a batch with the last records, but must not be read before them.
        if broker.is_rate_limited:
            self.catch_up(broker)
        self.end_input()
        return super().run_to_end(broker)


def run_together(jobs: Iterable[StreamJob], broker: Broker, live: bool = False) -> None:
    """Run jobs concurrently. On the first failure, stop the other jobs and raise the error."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(broker, live))
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
