"""Streams that process raw records without decoding their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailgrid.functions.clock import utc_date
from hailgrid.sources.brokers import Broker
from hailgrid.sources.topics import (
    ALL_TOPICS,
    RECORD_SCHEMA,
    TRIPS,
    union_topics,
    with_epoch_times,
)
from hailgrid.streaming.jobs import StreamJob, TableJob


class ArchiveStream(StreamJob):
    """Archives every topic's records unchanged and exactly once, partitioned by topic and day."""

    topics = ALL_TOPICS

    def source(self, *records: DataFrame) -> DataFrame:
        all_records = union_topics(dict(zip(self.topics, records)))
        return all_records.withColumn(
            "record_day", utc_date(F.unix_millis("record_time"))
        )

    def writer(self, stream: DataFrame, broker: Broker) -> DataStreamWriter:
        writer = stream.writeStream.format("parquet")
        return writer.partitionBy("topic", "record_day").option(
            "path", f"{self.folder}/archive"
        )

    def result(self) -> DataFrame:
        schema = f"{RECORD_SCHEMA}, topic string, record_day date"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/archive")


def build_archive_manifest(archive: DataFrame) -> DataFrame:
    """Return statistics per topic and day for verifying that an archive is complete."""
    return archive.groupBy("topic", "record_day").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
        F.min("record_id").alias("min_record_id"),
        F.max("record_id").alias("max_record_id"),
    )


class TripDedupStream(TableJob):
    """Deduplicates trip records, no matter how late a duplicate arrives.

    Duplicates share a record time, so each batch reads only the stored digests for its own times.
    """

    topics = (TRIPS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "record_ts bigint, digest binary, record_key string, payload string"
        self.table = self.append_table("table", schema, "record_ts")

    def source(self, records: DataFrame) -> DataFrame:
        content = F.to_json(F.struct("record_us", "record_key", "payload"))
        with_digest = with_epoch_times(records).withColumn(
            "digest", F.unhex(F.sha2(content, 256))
        )
        return with_digest.select(*self.table.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append_unseen(
            batch.distinct(), batch_id, keys=["record_ts", "digest"]
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("digest")
