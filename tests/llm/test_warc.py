"""All pages and archives in these tests are synthetic, and some are deliberately malformed."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from unittest.mock import patch

import pyarrow as pa
import pytest

from hailgrid.llm import queries, warc
from hailgrid.llm.warc import (
    archived_pages,
    assemble_captures,
    read_records,
    write_pages,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_text, table
from tests.observing import sum_shuffle_metric

URL = "https://example.org/a?b=c"


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_warc_record(
    warc_type: str, record_id: str | None, *concurrent_ids: str, block=b"", extra=""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        *(f"WARC-Concurrent-To: <{c}>" for c in concurrent_ids),
    ]
    lines += [f"WARC-Record-ID:\r\n <{record_id}>"] if record_id else []
    header = "\r\n".join([*lines, f"{extra}Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    nested_warc = (
        f"\r\n\r\n{make_warc_record('response', 'forged').decode()}WARC/1.1\x00\r\n\r"
    )
    cases = [
        ((1, URL, large_html), 7),
        ((7, URL, large_html), None),
        ((7, URL, large_html), 7),
        ((None, "http://example.org/ü +%41\r\nWARC-Type: x", large_html), 7),
        ((2, None, small_html), None),
        ((2, None, small_html), None),
        ((3, "", None), None),
        ((4, URL, ""), None),
        ((-5, URL, nested_warc), None),
        ((6, URL, "WARC/1.1 " + generate_text(1, 1000) * 3000), None),
    ]
    archive_dir = str(tmp_path / "archives")
    write_pages(make_pages_df(spark, [page for page, _ in cases]), archive_dir)
    records = read_records(spark, archive_dir, keep_payloads=False)
    expected = []
    for (page_id, url, html), original_id in cases:
        payload = (html or "").encode()
        warc_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha1(payload).hexdigest(),
                warc_type,
                original_id,
                url,
            )
        )
    assert collect_sorted_rows(archived_pages(assemble_captures(records))) == sort_rows(
        expected
    )
    assert records.filter("error IS NOT NULL").isEmpty()


def test_round_trip_query_includes_payloads_in_captures(spark, tmp_path):
    make_pages_df(spark, [(1, URL, generate_text(1))]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with patch.object(warc, "archived_pages") as mock_archived_pages:
        queries.warc_round_trip(spark, str(tmp_path))
    captures = mock_archived_pages.call_args.args[0]
    assert collect_sorted_rows(captures.select("response.payload")) == [
        (generate_text(1).encode(),)
    ]


def test_archived_pages_does_not_shuffle_payloads(spark, tmp_path):
    page = b"x" * 100_000
    responses = (make_warc_record("response", f"r{n}", block=page) for n in range(5))
    (tmp_path / "large.warc").write_bytes(b"".join(responses))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    with patch.object(
        warc.captures, "materialize", wraps=warc.captures.materialize
    ) as materialize_spy:
        assert (
            collect_sorted_rows(archived_pages(captures).select("payload_bytes"))
            == [(len(page),)] * 5
        )
    assert sum_shuffle_metric(materialize_spy.call_args.args[0], "dataSize") < len(page)
    assert collect_sorted_rows(captures.select("response.payload")) == [(page,)] * 5


def test_capture_records_keep_their_own_payloads_with_duplicate_ids(spark, tmp_path):
    duplicates = b"".join(
        make_warc_record("response", "r", block=b"x" * n) for n in range(1, 9)
    )
    (tmp_path / "twins.warc").write_bytes(
        duplicates + make_warc_record("request", "q", "r", block=b"asked")
    )
    (capture,) = assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert sha1(capture.response.payload).hexdigest() == capture.response.payload_digest
    assert [request.payload for request in capture.requests] == [b"asked"]


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    write_pages(
        make_pages_df(spark, [(n, URL, generate_text(n)) for n in range(9)]),
        str(tmp_path / "archives"),
    )
    members = []
    for data in (file.read_bytes() for file in tmp_path.glob("archives/*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
    assert len(members) == 27
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_assembles_captures_across_files_from_links_in_either_direction(
    spark, tmp_path
):
    content_type_header = "Content-Type: application/http\r\n"
    digest_header = (
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(b'body').digest()).decode()}\r\n"
    )
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response",
            "r1",
            "q1",
            block=b"HTTP/1.1 404 No\r\nA: 1\r\nA: 2\r\n\r\nbody",
            extra=content_type_header + digest_header,
        ),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m3", "lost"),
        make_warc_record("response", "r2"),
    ]
    second_records = [
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "q1"),
        make_warc_record("metadata", "m1", "other", "r1"),
        make_warc_record("response", "r2"),
        make_warc_record("resource", None),
    ]
    (tmp_path / "first.warc.gz").write_bytes(gzip.compress(b"".join(first_records)))
    (tmp_path / "second.warc").write_bytes(b"".join(second_records))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    ids = captures.select(
        "response.record_id", "requests.record_id", "metadata.record_id"
    )
    assert collect_sorted_rows(ids) == [
        (None, [], []),
        (None, [], ["m3"]),
        ("r1", ["q1"], ["m1", "m2"]),
        ("r2", ["q2"], []),
    ]
    response = captures.filter("capture_id = 'r1'").first().response
    assert (response.first_line, response.fields) == ("HTTP/1.1 404 No", {"a": "1, 2"})
    assert (response.payload, response.error) == (b"body", None)


def test_splits_oversized_capture_across_rows(spark, tmp_path):
    metadata_records = (
        make_warc_record("metadata", f"m{n}", "hub") for n in range(500)
    )
    (tmp_path / "crowd.warc").write_bytes(
        make_warc_record("response", "hub") + b"".join(metadata_records)
    )
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), companions_per_row=50
    ).collect()
    assert (
        sum(len(row.metadata) for row in rows)
        == 500
        > 5 * max(len(row.metadata) for row in rows)
    )
    assert [row.part for row in rows if row.response] == [0]


@pytest.mark.parametrize("suffix, pack", [("warc", bytes), ("warc.gz", gzip.compress)])
def test_reports_malformed_records_and_reads_valid_ones(spark, tmp_path, suffix, pack):
    nested_records = make_warc_record("resource", "inner") * 2
    data = [
        make_warc_record("resource", "a", block=nested_records),
        make_warc_record(
            "resource",
            "b",
            block=b"x",
            extra=f"WARC-Payload-Digest: sha1:{'0' * 40}\r\n",
        ),
        make_warc_record("resource", "c").replace(b"Content-Length", b"Content-Lost"),
        make_warc_record("resource", "d", block=b"whole"),
        make_warc_record("resource", "e", block=b"x" * 100)[:-50],
    ]
    (tmp_path / f"broken.{suffix}").write_bytes(pack(b"".join(data)))
    rows = read_records(spark, str(tmp_path)).collect()
    assert {
        row.record_id: row.error and row.error.split(" in ")[0] for row in rows
    } == {
        "a": None,
        "b": "payload fails its digest",
        "c": "record without a length",
        "d": None,
        "e": "record cut short",
    }
    assert rows[0].payload == nested_records


def test_empty_input_produces_no_archives_or_rows(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_pages(make_pages_df(spark, []), str(archive_dir))
    assert not list(archive_dir.glob("*.warc.gz"))
    assert (
        archived_pages(
            assemble_captures(read_records(spark, str(archive_dir)))
        ).collect()
        == []
    )
