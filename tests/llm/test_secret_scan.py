"""All credentials in these tests are synthetic."""

import random
import re

from pyspark.sql import functions as F

from hailgrid.llm.secret_scan import find_secret_candidates, scan_secrets
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, uses_python_udf

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0f1e2d3c4b5a69788796"


def expected_base_spans(text: str | None) -> list[tuple]:
    text = text or ""
    matches = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    return sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda s: s[1],
    )


def test_base_spans_match_brute_force(spark):
    parts = [
        "token",
        "PassWD",
        "API_key",
        "ſecret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    parts += ["AKIA", "Q7Q7Q7Q", "0123abcd", HEX, "é\U0001f642", "secret="]
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(300)]
    rows += [
        *make_edge_case_rows(),
        (300, "token=secret: abcdefghijklmnop"),
        (301, f"é {HEX}" * 20_000),
    ]
    results = scan_secrets(documents(spark, rows), "source", "doc_id").collect()
    spans = [
        (row.doc_id, [(f.kind, f.start, f.end) for f in row.findings])
        for row in results
    ]
    assert sort_rows(spans) == sort_rows(
        (row[0], expected_base_spans(row[1])) for row in rows
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    owners_by_text = {
        "password=wIdelyC0piedVal": ["a", "b", "c", None],
        "password=0nlyOneOwnerHas": ["a", "a", "a"],
        "password=tw0OwnersHaveIt": ["a", "b"],
        "password=your_password_here": ["a"],
    }
    text_owner_pairs = [
        (text, owner) for text, owners in owners_by_text.items() for owner in owners
    ]
    rows = [(n, text, "en", owner) for n, (text, owner) in enumerate(text_owner_pairs)]
    rows += [rows[4], (20, "secret: '0nlyOneOwnerHas'", "en", "a")]
    results = scan_secrets(documents(spark, rows), "source", F.col("doc_id")).collect()
    classifications = {row.doc_id: [f[3:] for f in row.findings] for row in results}
    assert len(results) == len(rows)
    assert classifications[0] == [(4, 4, "example")]
    assert classifications[4] == classifications[20] == [(1, 4, "live")]
    assert classifications[7] == [(2, 2, "shared")]
    assert classifications[9] == [(1, 1, "example")]


def test_detects_additional_secret_types(spark):
    body = "Zq9" * 12
    texts = {
        "github": f"ghp_{body}",
        "slack": f"xoxb-{body}",
        "google": f"AIza{body[:35]}",
        "stripe": f"sk_live_{body}",
        "jwt": f"eyJ{body}.eyJ{body}.{body}",
        "url": "://admin:hunter22@",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----",
    }
    docs = documents(
        spark, [(n, f"see {text} ok") for n, text in enumerate(texts.values())]
    )
    findings = (
        scan_secrets(docs, "source", "doc_id").select(F.inline("findings")).collect()
    )
    assert {f.kind: (f.start, f.end) for f in findings} == {
        k: (4, 4 + len(t)) for k, t in texts.items()
    }
    assert not uses_python_udf(docs.select(find_secret_candidates(F.col("text"))))


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, []), "source", "doc_id").collect() == []
