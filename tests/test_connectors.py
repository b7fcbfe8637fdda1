"""Tests for Kafka, Elasticsearch and Phoenix connector options and data. All hosts are fake."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hailgrid.sinks.connectors import elasticsearch_index, phoenix_table
from hailgrid.sources.brokers import KafkaBroker, records_from_kafka, records_to_kafka
from hailgrid.sources.topics import TRIPS
from tests.building import MIDNIGHT_MS
from tests.comparing import collect_sorted_rows


@pytest.fixture
def saved(monkeypatch) -> SimpleNamespace:
    """Mock `DataFrameWriter.save` and capture the `rows` and `options` of the last write."""
    last_write = SimpleNamespace()

    def mock_save(writer, **options):
        last_write.rows, last_write.options = writer._df, options

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return last_write


def test_elasticsearch_sink_forwards_options_and_derives_document_id_from_key(
    spark, saved
):
    df = spark.sql(
        "VALUES (1, 'a', 5), (1, 'a', 6), (1, NULL, 7) AS rows(ts, cell, total)"
    )
    elasticsearch_index("search.example", "surge", {"es.port": "9243"}).write(
        df, ["ts", "cell"]
    )
    assert saved.options == {
        "format": "org.elasticsearch.spark.sql",
        "mode": "append",
        "es.nodes": "search.example",
        "es.resource": "surge",
        "es.mapping.id": "document_id",
        "es.port": "9243",
    }
    first_id, same_key_id, other_key_id = (
        row.document_id for row in saved.rows.collect()
    )
    assert first_id == same_key_id != other_key_id


def test_phoenix_sink_forwards_options_and_writes_rows_unchanged(spark, saved):
    phoenix_table("keeper.example", "surge", {"TenantId": "city"}).write(
        spark.range(2), ["id"]
    )
    assert saved.options == {
        "format": "phoenix",
        "mode": "append",
        "zkUrl": "keeper.example",
        "table": "surge",
        "TenantId": "city",
    }
    assert collect_sorted_rows(saved.rows) == [(0,), (1,)]


def test_kafka_publish_partitions_by_key_and_orders_messages(
    spark, saved, many_partitions
):
    records = spark.range(600, 0, -1).selectExpr(
        "id AS record_id",
        "now() AS record_time",
        "string(id % 9) AS record_key",
        "id AS payload",
    )
    KafkaBroker(spark, "broker.example:9092", {TRIPS.name: "trips"}).publish(
        TRIPS.name, records
    )
    expected_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "trips",
    }
    assert saved.options == {"format": "kafka", **expected_options}
    messages = saved.rows.select(
        "key", "value", F.spark_partition_id().alias("task")
    ).toPandas()
    for _, group in messages.groupby("key"):
        assert group.value.is_monotonic_increasing and group.task.nunique() == 1
    assert len(messages) == 600 and messages.task.nunique() > 1


def test_kafka_source_starts_at_earliest_offset_and_fails_on_data_loss(spark):
    broker = KafkaBroker(spark, "broker.example:9092", {TRIPS.name: "trips"})
    assert broker.source_options(TRIPS.name) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "trips",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def test_kafka_messages_round_trip_with_unique_record_ids(spark):
    timestamp = datetime(2024, 3, 25, tzinfo=UTC)
    messages = spark.createDataFrame(
        [(b"k", "é".encode(), 0, 1, timestamp), (None, None, 1, 0, timestamp)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    records = records_from_kafka(messages)
    assert records.select("record_id").distinct().count() == 2
    round_trip_df = records_to_kafka(records).select(
        "key", "value", F.unix_millis("timestamp")
    )
    assert collect_sorted_rows(round_trip_df) == [
        (None, None, MIDNIGHT_MS),
        ("k", "é", MIDNIGHT_MS),
    ]
