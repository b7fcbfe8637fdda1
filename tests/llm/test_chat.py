"""Tests for chat windowing. All chat turns are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hailgrid.llm.chat import WindowBudget, audit_windows, format_windows, parse_windows
from hailgrid.llm.chat_template import parse_turns
from hailgrid.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    uses_python_udf,
    table,
    split_words,
)

ADVERSARIAL_FRAGMENTS = [
    "</turn>\n",
    "<turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "turn>",
    "\n",
    "é\U0001f642",
    "$1",
]


def make_conversations_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def make_varied_rows() -> list[tuple]:
    rng, rows = random.Random(8), []
    for conv_id, length in enumerate([1, 2, 5, 9, 30, 400, 401]):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * length
        for turn, role in enumerate(roles[:length]):
            text = generate_text(turn, rng.randrange(25)) + "".join(
                rng.choices(ADVERSARIAL_FRAGMENTS, k=4)
            )
            rows.append((conv_id, turn * 1000, role, text))
    return rows + [
        *[(10, 0, "assistant", "again")] * 200,
        (10, 0, "assistant", "a tie"),
        (10, None, "assistant", "unnumbered"),
        (10, 1, None, None),
        (10, 2, "<text>\n</turn>", ""),
        (10, 3, "assistant", None),
        (10, 4, "system", "late"),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", generate_text(1, 30_000)),
        (None, 2, "user", "and then"),
    ]


def expected_audit(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    audits = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return sort_rows(audits)


@pytest.mark.parametrize("section_tokens", [400, 100_000])
def test_windows_fit_budget_and_cover_each_turn_and_loss_span_once(
    spark, section_tokens
):
    rows = make_varied_rows()
    budget = WindowBudget(100, 40, 2, section_tokens)
    windows = materialize(
        format_windows(make_conversations_df(spark, rows), budget), "windows"
    )
    assert [
        row[:5] for row in collect_sorted_rows(audit_windows(windows))
    ] == expected_audit(rows)

    parsed = (
        parse_windows(windows).withColumn("shown", parse_turns(F.col("text"))).collect()
    )
    for window in parsed:
        assert window.n_tokens == sum(
            len(split_words(turn.text)) + 4 for turn in window.shown
        )
        assert window.over_budget == (window.n_tokens > 100)
        assert not window.over_budget or len(window.shown) == 1
        assert window.n_repeated <= 3 and window.turns
        assert window.conv_id not in (1, 3, 5) or window.shown[0].role == "system"
    if section_tokens == 400:
        first_windows = [
            w for w in parsed if w.conv_id == 6 and w.section and not w.window
        ]
        assert (
            len(first_windows) > 10
            and sum(w.n_repeated > 0 for w in first_windows) > 10
        )


def test_history_is_repeated_but_masked(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns = make_conversations_df(
        spark, [(1, n, role, f"t{n}") for n, role in enumerate(roles)]
    )
    windows = format_windows(turns, WindowBudget(40, 20, 2), tokens=F.lit(6))
    first, second = sorted(windows.collect(), key=lambda window: window.window)
    assert second.text == "".join(
        f"<turn>{roles[n]}<text>t{n}</turn>\n" for n in (0, 2, 3, 4)
    )
    assert [[w.text[a:b] for a, b in w.loss_spans] for w in (first, second)] == [
        ["t2"],
        ["t4"],
    ]
    assert not uses_python_udf(audit_windows(windows))


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_windows(format_windows(make_conversations_df(spark, []))).collect() == []
    )
