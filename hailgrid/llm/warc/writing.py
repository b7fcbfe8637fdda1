"""Write pages as WARC 1.1 transactions, deduplicating large payloads."""

import zlib
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, UUID, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.workspace import ScratchTables, SharedPath, broadcast_if_small

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE = "application/http; msgtype=response"
_REQUEST = "application/http; msgtype=request"
_FIELDS = "application/warc-fields"
_HTML = "text/html; charset=utf-8"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_GZIP, _GZIP_LEVEL = 31, 3
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 1000,
) -> None:
    """Write rows of `page_id`, `url` and `html` as `*.warc.gz` files in a new `folder`.

    Each row produces a response, a request and a metadata record, each in its own gzip member. The
    payload is the UTF-8 encoded HTML. Payloads of at least `revisit_bytes` are deduplicated: the
    row with the largest id is written as the response, and the rest as revisit records that
    reference it. Null ids sort lowest, and ties go to the largest URL.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null URL is written as
    `about:blank`; the metadata stores the exact URL and id unless they are null. Duplicate rows are
    separate captures, of which only one can be the referenced response. Extra columns are ignored,
    and empty input produces no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    namespace = uuid5(NAMESPACE_URL, f"{folder} {date}")

    def encode_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                # Spark's text writer commits files safely on any file system, but always appends a
                # line separator. Every gzip member here ends in a zero byte, so strip that byte and
                # let the writer restore it as the separator.
                members = [
                    _serialize_capture(row, date, namespace)[:-1] for row in rows
                ]
                yield pa.record_batch({"members": members})

    with ScratchTables(pages.sparkSession) as scratch:
        encoded = _deduplicate_payloads(pages, revisit_bytes, scratch).mapInArrow(
            encode_batches, "members binary"
        )
        encoded.selectExpr("string(members)").write.text(
            folder, compression="none", lineSep="\0"
        )
    output_dir = SharedPath(pages.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt") and (output_dir / name).size():
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )


def _deduplicate_payloads(
    pages: DataFrame, revisit_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return each page with its `digest`, `size`, unique `name` and `payload` (null for revisits).

    An original response uses its digest as its `name`, so its revisits can derive its record id.
    """
    hashed = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).selectExpr("*", "sha1(payload) AS digest", "length(payload) AS size")
    candidates = hashed.drop("payload").filter(F.col("size") >= revisit_bytes)
    candidates = scratch.store(
        candidates.withColumn("row", F.monotonically_increasing_id()), "digests"
    )
    originals = candidates.groupBy("digest").agg(
        F.max(F.struct("page_id", "url", "row")).alias("original"),
        F.count("*").alias("n"),
    )
    originals = broadcast_if_small(
        scratch.store(originals.filter("n > 1").drop("n"), "originals")
    )

    revisits = (
        candidates.join(originals, "digest")
        .filter("row != original.row")
        .drop("row", "original")
    )
    unique = hashed.join(originals, "digest", "anti")
    numbered = unique.unionByName(revisits, allowMissingColumns=True).withColumn(
        "name", F.monotonically_increasing_id().cast("string")
    )
    original_pages = (
        hashed.join(originals, "digest")
        .filter("page_id <=> original.page_id AND url <=> original.url")
        .drop("original")
        .dropDuplicates(["digest"])
    )
    return numbered.unionByName(original_pages.withColumn("name", F.col("digest")))


def _serialize_capture(page: dict, date: str, namespace: UUID) -> bytes:
    def make_record_id(role: str, name: str = page["name"]) -> str:
        return f"<{uuid5(namespace, f'{role} {name}').urn}>"

    uri = quote(page["url"] or "about:blank", _URI_PUNCTUATION)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}
    response_id = make_record_id("response")
    companion_headers = {**common_headers, "WARC-Concurrent-To": response_id}

    response_headers = {
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK", {"Content-Type": _HTML, "Content-Length": page["size"]}
    )
    if page["payload"] is None:
        response_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id("response", page["digest"]),
        }
        response = _serialize_record(
            "revisit", response_id, response_headers, _RESPONSE, http_headers
        )
    else:
        response = _serialize_record(
            "response",
            response_id,
            response_headers,
            _RESPONSE,
            http_headers + page["payload"],
        )

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    http_request = _serialize_headers(f"GET /{path} HTTP/1.1", {"Host": host})
    request = _serialize_record(
        "request", make_record_id("request"), companion_headers, _REQUEST, http_request
    )

    page_metadata = {"page-id": page["page_id"], "url": page["url"]}
    fields = "".join(
        f"{name}: {quote(str(value))}\r\n"
        for name, value in page_metadata.items()
        if value is not None
    )
    metadata = _serialize_record(
        "metadata",
        make_record_id("metadata"),
        companion_headers,
        _FIELDS,
        fields.encode(),
    )
    return response + request + metadata


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    header_lines = (f"{name}: {value}" for name, value in fields.items())
    return "\r\n".join([start_line, *header_lines, "", ""]).encode()


def _serialize_record(
    record_type: str, record_id: str, fields: dict, content_type: str, block: bytes
) -> bytes:
    """Serialize a WARC record as one or more gzip members.

    A member ends with its uncompressed size in little-endian order. Large records are split across
    members so that the last byte of each is always zero.
    """
    id_fields = {"WARC-Type": record_type, "WARC-Record-ID": record_id}
    content_fields = {"Content-Type": content_type, "Content-Length": len(block)}
    record = (
        _serialize_headers("WARC/1.1", id_fields | fields | content_fields)
        + block
        + b"\r\n\r\n"
    )
    chunks = (
        record[start : start + _MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, _GZIP_LEVEL, _GZIP) for chunk in chunks)
