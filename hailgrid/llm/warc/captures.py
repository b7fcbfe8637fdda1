"""Group WARC records into captures, across files, using their WARC-Concurrent-To ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hailgrid.sinks.parquet import write_compact
from hailgrid.workspace import broadcast_if_small, materialize, create_scratch_folder

_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"
_IS_COMPANION = "record_type IN ('request', 'metadata')"


def assemble_captures(records: DataFrame, companions_per_row: int = 1000) -> DataFrame:
    """Group the output of `read_records` into one row per capture.

    Each row has `capture_id`, `response`, `requests` and `metadata`. A capture is defined by a
    response, revisit or resource record. Crawlers link in either direction, so a companion (a
    request or metadata record) matches a capture if either references the other or both reference
    the same record. Among multiple matches, a capture that the companion references takes
    precedence, then the smallest id.

    Only records of other types are filtered out. An unmatched record, or one with no id to match
    on, gets its own row. Duplicate responses are deduplicated by id, while duplicate companions
    are kept. A capture with more than `companions_per_row` companions is split into rows of about
    that size, numbered by `part`, and only part 0 has the response. Empty input produces empty
    output.

    Every response includes its payload, but it is only shuffled if a job reads `response.payload`.
    """
    staged = _materialize_records(records)
    responses = staged.filter("is_response")
    companions = staged.filter("NOT is_response")

    membership = materialize(
        _assign_companions_to_captures(responses, companions), "warc-membership"
    )
    num_parts = F.ceil(F.count("*") / companions_per_row).alias("parts")
    hot_keys = membership.groupBy("capture_id").agg(num_parts).filter("parts > 1")
    hot_keys = broadcast_if_small(materialize(hot_keys, "warc-crowded"))
    assigned = companions.join(
        membership.join(hot_keys, "capture_id", "left"), "id", "left"
    )
    salted_companions = assigned.selectExpr(
        "coalesce(capture_id, id) AS capture_id",
        "zeroifnull(pmod(xxhash64(id), parts)) AS part",
        "is_response",
        "record",
    )
    keyed_responses = responses.selectExpr("*", "id AS capture_id", "0L AS part")
    members = salted_companions.unionByName(keyed_responses, allowMissingColumns=True)
    # `row` breaks ties, so that a response and its payload come from the same record.
    valid_first = F.when(
        F.col("is_response"), F.struct("record.error", "record.date", "row")
    )
    captures = members.groupBy("capture_id", "part").agg(
        F.min_by("record", valid_first).alias("response"),
        F.min_by("payload", valid_first).alias("payload"),
        _collect_records_of_type("request").alias("requests"),
        _collect_records_of_type("metadata").alias("metadata"),
    )
    response_with_payload = F.col("response").withField("payload", F.col("payload"))
    return captures.withColumn("response", response_with_payload).drop("payload")


def _materialize_records(records: DataFrame) -> DataFrame:
    """Materialize capture records in one scan, with response payloads in a separate column."""
    is_response = F.expr(_IS_RESPONSE)
    payload = F.col("payload")
    capture_records = records.filter(f"{_IS_RESPONSE} OR {_IS_COMPANION}").select(
        F.struct("*")
        .withField("payload", F.when(~is_response, payload))
        .alias("record"),
        F.when(is_response, payload).alias("payload"),
        F.expr(
            "coalesce(record_id, concat('unnamed:', monotonically_increasing_id())) AS id"
        ),
        F.monotonically_increasing_id().alias("row"),
        is_response.alias("is_response"),
    )
    return write_compact(
        capture_records, create_scratch_folder(records.sparkSession, "warc-records")
    )


def _collect_records_of_type(record_type: str) -> Column:
    """Collect a group's records of the given type into an array sorted by record id."""

    def compare(left: Column, right: Column) -> Column:
        left_id = left["record_id"]
        right_id = right["record_id"]
        return F.when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)

    matching_record = F.when(
        F.col("record.record_type") == record_type, F.col("record")
    )
    return F.array_sort(F.collect_list(matching_record), compare)


def _assign_companions_to_captures(
    responses: DataFrame, companions: DataFrame
) -> DataFrame:
    """Return the `id` and `capture_id` of each companion that matches a capture.

    Each linked id is first resolved to one capture, so heavily referenced ids cause no join fan-out.
    """
    links = F.expr(
        "explode(array_append(coalesce(record.concurrent_to, array()), id)) AS link"
    )
    best_match = F.expr(
        "min(struct(link != id AS indirect, id AS capture_id)) AS claim"
    )
    link_lookup = materialize(
        responses.select("id", links).groupBy("link").agg(best_match), "warc-claims"
    )
    matches = companions.select("id", links).join(link_lookup, "link")
    return matches.groupBy("id").agg(F.min("claim")["capture_id"].alias("capture_id"))


def archived_pages(captures: DataFrame, id_type: DataType | str = "long") -> DataFrame:
    """Extract pages from captures written by `write_pages`, resolving revisits to their originals.

    Returns `page_id`, `payload_bytes` and `payload_digest` (both of the full payload),
    `record_type`, `refers_to` (a revisit's original page id) and `url`. If the original page is
    missing from `captures`, the revisit's `payload_bytes` and `refers_to` are null.
    """
    metadata_fields = F.get("metadata", 0)["fields"]
    # A null check on the whole response struct would read its payload.
    pages = captures.filter("response.record_type IS NOT NULL").select(
        F.url_decode(metadata_fields["page-id"]).cast(id_type).alias("page_id"),
        F.url_decode(metadata_fields["url"]).alias("url"),
        "capture_id",
        "response.record_type",
        "response.payload_bytes",
        "response.payload_digest",
        "response.refers_to",
    )
    pages = materialize(pages, "archived-pages")
    responses = pages.filter("record_type != 'revisit'")
    revisits = pages.filter("record_type = 'revisit'")
    originals = responses.selectExpr(
        "capture_id AS refers_to", "page_id AS original", "payload_bytes"
    )
    resolved = revisits.drop("payload_bytes").join(originals, "refers_to", "left")
    return resolved.unionByName(responses, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
        "url",
    )
