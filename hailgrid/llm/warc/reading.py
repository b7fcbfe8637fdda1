"""Read WARC files into a DataFrame of records, one file per task."""

import hashlib
import re
from base64 import b32decode
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_DELIMITER = _BLANK_LINE + _VERSION
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "first_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_records(
    spark: SparkSession, folder: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` and `*.warc` files in a folder, returning one row per record.

    `first_line` and `fields` are parsed from a block's HTTP headers or WARC fields, with names
    lowercased. The remainder is the `payload`, still transfer-encoded, and `payload_digest` is its
    hex SHA-1. Revisits use their declared digest. A record that is truncated, has no Content-Length
    or fails digest validation gets an `error` with its file path, and parsing resumes at the next
    record. A corrupt gzip stream fails the job unless Spark is configured to ignore corrupt files.
    A folder with no matching files produces empty output.

    Compressed files are streamed in bounded memory. Uncompressed files are loaded fully into
    memory and are limited to 2 GB each.
    """

    def parse_batches(batches):
        chunks = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        rows, buffered_bytes = [], 0
        for path, file_chunks in groupby(chunks, itemgetter(0)):
            for header, block, error in _reassemble_records(
                map(itemgetter(1), file_chunks)
            ):
                row = _parse_record(header, block)
                if error := error or row.get("error"):
                    row["error"] = f"{error} in {path}"
                rows.append(row if keep_payloads else row | {"payload": None})
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    compressed = spark.read.text(
        folder, lineSep=_RECORD_DELIMITER.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    chunks = uncompressed.union(
        compressed.selectExpr("_metadata.file_path", "binary(value)")
    )
    return chunks.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def _reassemble_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Yield `(header, block, error)` for each record of a file split on `_RECORD_DELIMITER`.

    A block may itself contain the delimiter, so parts are rejoined until Content-Length is reached.
    """
    parts = (part for chunk in chunks for part in chunk.split(_RECORD_DELIMITER))
    for part in parts:
        header, _, block = part.partition(_BLANK_LINE)
        if length_match := _CONTENT_LENGTH_PATTERN.search(header + b"\r\n"):
            length = int(length_match[1])
            body = bytearray(block)
            while len(body) < length and (next_part := next(parts, None)) is not None:
                split_at_header_end = not body and _BLANK_LINE not in part
                body += (
                    _VERSION if split_at_header_end else _RECORD_DELIMITER
                ) + next_part
            yield header, bytes(body[:length]), _length_error(body, length)
        elif part.strip():
            yield header, b"", "record without a length"


def _length_error(body: bytearray, length: int) -> str | None:
    if len(body) < length:
        return "record cut short"
    return "record of the wrong length" if body[length:].strip() else None


def _fields(lines: str) -> dict[str, str]:
    """Parse `name: value` lines into a dict, joining the values of repeated names with commas."""
    fields: dict[str, str] = {}
    for line in _HEADER_FOLD_PATTERN.sub(" ", lines).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(header: bytes, block: bytes) -> dict:
    warc_headers = _fields(header.decode(errors="replace"))
    row = {
        "record_id": warc_headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": warc_headers.get("warc-type", "").lower() or None,
        "concurrent_to": re.findall(
            r"[^<>,\s]+", warc_headers.get("warc-concurrent-to", "")
        ),
        "refers_to": warc_headers.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": warc_headers.get("warc-target-uri", "").strip("<>") or None,
        "date": warc_headers.get("warc-date"),
    }
    content_type = warc_headers.get("content-type", "").lower()
    payload = block
    if content_type.startswith("application/http"):
        header_end = _HTTP_HEADER_END_PATTERN.search(block)
        first_line, _, http_headers = (
            block[: header_end.start()].decode("latin-1").partition("\n")
        )
        row |= {"first_line": first_line.strip(), "fields": _fields(http_headers)}
        payload = block[header_end.end() :]
    elif content_type.startswith("application/warc-fields"):
        return row | {"fields": _fields(block.decode(errors="replace"))}

    declared_digest = _sha1_to_hex(warc_headers.get("warc-payload-digest", ""))
    if row["record_type"] == "revisit":
        return row | {"payload_digest": declared_digest}
    digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
    return (
        row
        if declared_digest in (None, digest)
        else row | {"error": "payload fails its digest"}
    )


def _sha1_to_hex(digest_header: str) -> str | None:
    """Convert a prefixed hex or Base32 SHA-1 digest to hex. Return None for any other format."""
    if match := re.fullmatch(
        r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest_header.lower()
    ):
        return match[1] or b32decode(match[2], casefold=True).hex()
    return None
