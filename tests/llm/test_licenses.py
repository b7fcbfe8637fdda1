import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm.alignment import GAP, MATCH, MISMATCH, align_in_band, winnow
from hailgrid.llm.license_templates import LicenseTemplate, standard_templates
from hailgrid.llm.licenses import TemplateIndex, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

TEMPLATES = standard_templates()
MIT = TEMPLATES[0].text
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14).map(np.array)


def scan(text: str) -> list[dict]:
    return TemplateIndex(TEMPLATES, min_coverage=0.5).scan(
        pa.array(["under the", text])
    )[1]


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal = scores[i, j] + (MATCH if template[i] == text[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    alignment = align_in_band(template, text, -14, 14)
    assert alignment.score == scores.max()
    if alignment.score:
        assert (
            align_in_band(
                template, text[alignment.start : alignment.end], -14, 14
            ).score
            == alignment.score
        )


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(0, 1 << 60, 1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 450


def test_every_template_is_detected_with_correct_license_and_span():
    texts = [
        f"Größe \U0001f642 {generate_text(1)}\n{template.text}\n{generate_text(2)}"
        for template in TEMPLATES
    ]
    matches = TemplateIndex(TEMPLATES, min_coverage=0.5).scan(pa.array(texts))
    for template, text, [match] in zip(TEMPLATES, texts, matches):
        assert (match["license"], match["coverage"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.rstrip("./")


def test_reports_coverage_for_edited_commented_and_truncated_licenses():
    [edited] = scan(apply_random_edits(MIT, 20, seed=1).replace("\n", "\n * ").upper())
    [truncated] = scan(MIT[: len(MIT) * 2 // 3])
    assert edited["license"] == truncated["license"] == "MIT"
    assert 0.85 < edited["coverage"] < 1 and 0.6 < truncated["coverage"] < 0.7
    assert (
        scan(MIT[: len(MIT) // 4])
        == scan("under the BSD License")
        == scan(generate_text(3, 5000))
        == []
    )


def test_detects_all_consecutive_occurrences():
    assert [match["coverage"] for match in scan(f"{MIT} " * 5)] == [1] * 5
    assert len(scan("All rights reserved. " * 300)) == 300


def test_scan_handles_edge_cases_and_empty_input(spark):
    prefix = generate_text(4, 50_000)
    rows = [*make_edge_case_rows(), (1, f"{prefix} all RIGHTS reserved")]
    span = ("LicenseRef-All-Rights-Reserved", 1.0, len(prefix) + 1, len(prefix) + 20)
    expected = sort_rows((row[0], [span] if row[0] == 1 else []) for row in rows)
    assert collect_sorted_rows(scan_licenses(documents(spark, rows))) == expected
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([LicenseTemplate("Short", "public domain")], min_coverage=0.5)
