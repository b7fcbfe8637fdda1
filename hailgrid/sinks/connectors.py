"""Sinks for external stores, using the Spark connectors available on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ConnectorSink:
    """An external store that mirrors a stream's output.

    A stream may replay its last batch after a restart, so the store must upsert by key. For stores
    without a primary key, `id_column` adds a deterministic ID hashed from the key columns.
    """

    data_source: str
    options: Mapping[str, str] = field(default_factory=dict)
    mode: str = "append"
    id_column: str | None = None

    def write(
        self, rows: DataFrame, keys: Sequence[str], omit: Sequence[str] = ()
    ) -> None:
        """Write `rows` to the store. Columns in `omit` are dropped but may be part of the key."""
        if self.id_column:
            rows = rows.withColumn(
                self.id_column, F.sha2(F.to_json(F.struct(*keys)), 256)
            )
        rows.drop(*omit).write.save(
            format=self.data_source, mode=self.mode, **self.options
        )


def elasticsearch_index(
    nodes: str, index: str, options: Mapping[str, str] | None = None
) -> ConnectorSink:
    """Create an Elasticsearch sink. `options` adds settings such as `es.port` or credentials."""
    base_options = {
        "es.nodes": nodes,
        "es.resource": index,
        "es.mapping.id": "document_id",
    }
    settings = {**base_options, **(options or {})}
    return ConnectorSink(
        "org.elasticsearch.spark.sql", settings, id_column="document_id"
    )


def phoenix_table(
    zookeeper: str, table: str, options: Mapping[str, str] | None = None
) -> ConnectorSink:
    """Create a Phoenix sink. Upserts use the table's primary key, which must be the job's key."""
    return ConnectorSink(
        "phoenix", {"zkUrl": zookeeper, "table": table, **(options or {})}
    )
