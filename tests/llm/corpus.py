"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht".split(),
}

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = "doc text_hash row size key draw copies found kinds verdict tokens digest a.b".split()

_SYLLABLES = "ba do fen gi hu jor ka lin mo nu pa qui ro sen tu vé".split()


def generate_text(seed: int, length: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix random pseudowords with the language's function words."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[lang]
    words = [
        (
            rng.choices(function_words, [1 / rank for rank in range(1, 17)])[0]
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(length)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, length, 12)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(4)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that test name conflicts and quoting."""
    data = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(data).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    str_type = pa.string()
    return table(
        spark,
        padded_rows,
        doc_id=pa.int64(),
        text=str_type,
        lang=str_type,
        source=str_type,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate rows and ids."""
    long_text = generate_text(900, 60_000)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (None, generate_text(901), "en", "web"),
        (None, None, None, None),
        (9004, generate_text(902), "en", "web"),
        (9004, generate_text(902), "en", "web"),
        (9004, generate_text(903), "en", "web"),
        (9005, long_text, "en", "web"),
        (9006, f"{long_text} end", "en", "web"),
        (9007, "x" * 100_000, "en", "web"),
        (9008, "Émile İ ΟΔΟΣ \U0001f642\x00 漢字 é", "en", "web"),
        (-1, "One", "en", "web"),
        (-2, "one\n", "en", "web"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
