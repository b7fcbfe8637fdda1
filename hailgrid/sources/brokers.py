"""Message brokers backed by a Kafka cluster or a directory of Parquet logs.

Both produce streams with the same record schema, so jobs are independent of the backend.
"""

import re
import time
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hailgrid.sources.topics import RECORD_SCHEMA, arrival_day
from hailgrid.workspace import SharedPath

# A Kafka record ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16

# Holds an empty marker file named after each publication. Markers remain after the data expires.
_RECEIPTS_DIR = "_receipts"
_PUBLICATION_NAME_PATTERN = re.compile(r"(\d{10})-files(\d+)-end(\d+)-(.+)")


class Broker(Protocol):
    spark: SparkSession

    @property
    def is_rate_limited(self) -> bool:
        """Whether a micro-batch may contain only part of a topic's backlog."""

    def read(self, topic: str) -> DataFrame:
        """Read all records currently in the topic as a batch DataFrame."""

    def subscribe(self, topic: str) -> DataFrame:
        """Stream a topic from its earliest record; the stream fails if unread records are lost."""

    def publish(self, topic: str, records: DataFrame, token: str | None = None) -> None:
        """Append records to a topic, which assigns them IDs higher than any assigned before.

        The input `record_id` defines the send order and must be unique, counting from 0. Order is
        preserved per key. `token` is an idempotency key: brokers that support it skip the publish
        if the topic has already seen that token.
        """


class Publication(NamedTuple):
    """One `FolderBroker.publish` output: a directory of `files` files with IDs below `end_id`."""

    number: int
    files: int
    end_id: int
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:010}-files{self.files}-end{self.end_id}-{self.token}"


def _next_publication_number(publications: list[Publication]) -> int:
    return publications[-1].number + 1 if publications else 0


@dataclass(frozen=True)
class FolderBroker:
    """Stores each topic at `<folder>/<topic>.parquet`, as one file or an appendable directory.

    Each topic supports one publisher at a time. External writers may add files with their own IDs.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    @property
    def is_rate_limited(self) -> bool:
        return self.max_files_per_batch is not None

    def path(self, topic: str) -> str:
        return f"{self.folder}/{topic}.parquet"

    def read(self, topic: str, days: Collection[int] | None = None) -> DataFrame:
        """Read a topic. `days` filters by arrival day and prunes other days' published files."""
        reader = self.spark.read.schema(RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        records = reader.parquet(self.path(topic))
        if days is None:
            return records
        partition_day = F.regexp_extract(
            "_metadata.file_path", r"/arrival_day=(-?\d+)/[^/]+$", 1
        )
        file_filter = partition_day.isin("", *map(str, days))
        return records.filter(file_filter & arrival_day().isin(list(days)))

    def subscribe(self, topic: str) -> DataFrame:
        # The default maxFileAge would skip a file moved in with a week-old modification time.
        reader = self.spark.readStream.schema(RECORD_SCHEMA).options(
            recursiveFileLookup=True, ignoreMissingFiles=False, maxFileAge="36500d"
        )
        if self.is_rate_limited:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # The streaming file source accepts a single file only through a glob pattern.
        return reader.parquet(f"{self.folder}/{{{topic}.parquet}}")

    def publish(self, topic: str, records: DataFrame, token: str | None = None) -> None:
        """Publish records atomically as a numbered directory partitioned by arrival day."""
        root = SharedPath(self.spark, self.path(topic))
        history = self.publications(topic)
        if history:
            # The previous publisher may have been interrupted before writing its marker file.
            (root / f"{_RECEIPTS_DIR}/{history[-1].name}").touch()
        if any(publication.token == token for publication in history):
            return
        first_id = history[-1].end_id if history else self._first_free_id(topic)
        started_ms = time.time_ns() // 1_000_000
        metrics = Observation()
        staging_dir = root / f"_draft-{uuid.uuid4().hex}"
        output_df = records.withColumns(
            {"record_id": F.col("record_id") + first_id, "arrival_day": arrival_day()}
        ).observe(metrics, F.max(F.col("record_id") + 1).alias("end_id"))
        sorted_df = output_df.sortWithinPartitions("arrival_day", "record_id")
        sorted_df.write.parquet(str(staging_dir), partitionBy="arrival_day")

        files = sorted(staging_dir.matching("*/*.parquet"))
        # A rate-limited stream processes files in order of modification time.
        for i, file in enumerate(files):
            SharedPath(self.spark, file).set_modified(started_ms + i)
        number = _next_publication_number(history)
        end_id = metrics.get["end_id"] if files else first_id
        publication = Publication(number, len(files), end_id, token or uuid.uuid4().hex)
        staging_dir.move_to(root / publication.name)
        (root / f"{_RECEIPTS_DIR}/{publication.name}").touch()

    def publications(self, topic: str) -> list[Publication]:
        """List all of a topic's publications in order, including expired ones."""
        root = SharedPath(self.spark, self.path(topic))
        matches = map(
            _PUBLICATION_NAME_PATTERN.fullmatch,
            {*root.names(), *(root / _RECEIPTS_DIR).names()},
        )
        return sorted(
            Publication(*map(int, m.groups()[:3]), m[4]) for m in matches if m
        )

    def earliest_publication(self, topic: str) -> int:
        """Return the earliest unexpired publication number, or the next number if none remain."""
        retained = set(SharedPath(self.spark, self.path(topic)).names())
        history = self.publications(topic)
        return next(
            (p.number for p in history if p.name in retained),
            _next_publication_number(history),
        )

    def _first_free_id(self, topic: str) -> int:
        if not SharedPath(self.spark, self.path(topic)).exists():
            return 0
        return self.read(topic).agg(F.zeroifnull(F.max("record_id") + 1)).first()[0]


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's Kafka connector.

    `topic_names` maps the library's topic names to those used in the cluster.
    """

    spark: SparkSession
    servers: str
    topic_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_rate_limited(self) -> bool:
        return "maxoffsetspertrigger" in map(str.lower, self.options)

    def source_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic_names.get(topic, topic),
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            **self.options,
        }

    def read(self, topic: str) -> DataFrame:
        options = self.source_options(topic)
        return records_from_kafka(self.spark.read.load(format="kafka", **options))

    def subscribe(self, topic: str) -> DataFrame:
        options = self.source_options(topic)
        return records_from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, topic: str, records: DataFrame, token: str | None = None) -> None:
        """Publish with Spark's at-least-once Kafka writer. A repeated `token` is sent again."""
        sink_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic_names.get(topic, topic),
            **self.options,
        }
        records_to_kafka(records).write.save(format="kafka", **sink_options)


def records_from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to the record schema.

    Kafka stores only one timestamp, so `arrival_time` is the processing time of the batch.
    """
    return messages.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "record_id"
        ),
        F.col("timestamp").alias("record_time"),
        F.current_timestamp().alias("arrival_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def records_to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka messages.

    Kafka only preserves order per producer, so each key is sent by a single task.
    """
    partition_key = F.coalesce("record_key", F.col("record_id").cast("string"))
    sorted_df = records.repartition(partition_key).sortWithinPartitions("record_id")
    return sorted_df.selectExpr(
        "record_key AS key", "payload AS value", "record_time AS timestamp"
    )
