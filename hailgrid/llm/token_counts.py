"""Count byte-pair encoding (BPE) tokens without materializing them.

Each pre-tokenized piece starts as a linked list with one symbol per byte. A min-heap yields the
lowest-ranked adjacent pair, which is merged, until no mergeable pair remains. The token count is
the initial number of symbols minus the number of merges.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_MAX_CACHED_RUNS = 1_300_000
_MAX_CACHED_RUN_LENGTH = 64
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Tokenizer settings under which it is safe to split a text before its spaces and count each run
# independently: the split pattern of vocabularies with an end-of-word suffix, which drops
# whitespace, and the normalizers used with it.
_WORD_END_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_BEFORE_SPACE_PATTERN = re.compile(rb"(?<=[!-~])(?= )")
_PUNCTUATION = b".,;:!?"

MergeRanks = dict[str, dict[str, int]]


def count_bpe_tokens(symbols: list[str], ranks: MergeRanks) -> int:
    """Count the symbols left after all BPE merges. `ranks[left][right]` is a pair's merge rank.

    Ties go to the leftmost pair. Mutates `symbols` in place.
    """
    end = count = len(symbols)
    empty_ranks: dict[str, int] = {}
    heap = [
        (rank, pos)
        for pos in range(end - 1)
        if (rank := ranks.get(symbols[pos], empty_ranks).get(symbols[pos + 1]))
        is not None
    ]
    heapify(heap)
    # The empty string is the sentinel at both ends of the list and the tombstone after a merge.
    symbols.append("")
    next_links = list(range(1, end + 2))
    prev_links = list(range(-1, end))
    while heap:
        rank, pos = heappop(heap)
        right = next_links[pos]
        if ranks.get(symbols[pos], empty_ranks).get(symbols[right]) != rank:
            continue
        merged = symbols[pos] = symbols[pos] + symbols[right]
        symbols[right] = ""
        count -= 1
        prev_pos = prev_links[pos]
        next_pos = next_links[right]
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if (rank := ranks.get(merged, empty_ranks).get(symbols[next_pos])) is not None:
            heappush(heap, (rank, pos))
        if (rank := ranks.get(symbols[prev_pos], empty_ranks).get(merged)) is not None:
            heappush(heap, (rank, prev_pos))
    return count


def read_vocabulary(path: str | Path) -> dict:
    """What counting needs of a byte-level BPE file of the `tokenizers` library, as plain data."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    drops_spaces = [split.get("pattern") for split in splits] == [
        {"Regex": _WORD_END_SPLIT_PATTERN}
    ]
    normalizer = config["normalizer"] or {"normalizers": []}
    if (
        model["type"] != "BPE"
        or any(
            step not in _NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
        or not all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or not (drops_spaces or (not splits and last_step["use_regex"]))
    ):
        raise ValueError(f"{path} is not a kind of byte-level BPE that can be counted")
    ranks: MergeRanks = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks.setdefault(left, {})[right] = rank
    rules = {
        **config,
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return {
        "ranks": ranks,
        "word_end": model.get("end_of_word_suffix") or "",
        "special": [token["content"] for token in added_tokens],
        "drops_spaces": drops_spaces,
        "rules": json.dumps(rules),
        "remembered": {},
    }


class TokenCounter:
    """Counts tokens per whitespace-delimited run, memoizing the counts in a bounded cache.

    Only normalization and pre-tokenization are delegated to the `tokenizers` library, since they
    depend on its Unicode tables. It receives an empty vocabulary and performs no merges.
    """

    def __init__(self, vocabulary: dict):
        tokenizer = Tokenizer.from_str(vocabulary["rules"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._runs = (
            bytes.split if vocabulary["drops_spaces"] else _BEFORE_SPACE_PATTERN.split
        )
        longest_first = sorted(vocabulary["special"], key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._ranks = vocabulary["ranks"]
        self._word_end = vocabulary["word_end"]
        self._folds_case = self._normalize("A") == "a"
        self._remembered: dict[bytes, int] = vocabulary["remembered"]

    def count(self, text: bytes) -> int:
        """Return the number of tokens in a UTF-8 encoded text."""
        get_cached = self._remembered.get
        return sum(
            [get_cached(run) or self._count_run(run) for run in self._runs(text)]
        )

    def _count_run(self, run: bytes) -> int:
        """Count an uncached run, looking up a word and its trailing punctuation separately."""
        word = run.rstrip(_PUNCTUATION)
        if word != run and word[-1:].isalpha():
            return self._recall(word) + self._recall(run[len(word) :])
        if not run.isalpha():
            segments = self._special.split(run.decode(errors="replace"))
            pieces = (
                piece
                for segment in segments
                for piece, _ in self._pieces(self._normalize(segment))
            )
            return self._remember(
                run, len(segments) - 1 + sum(map(self._count_piece, pieces))
            )
        if self._folds_case and not run.islower():
            return self._recall(run.lower())
        return self._remember(run, self._count_piece(run.decode()))

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece)
        symbols[-1] += self._word_end
        return count_bpe_tokens(symbols, self._ranks)

    def _recall(self, run: bytes) -> int:
        return self._remembered.get(run) or self._count_run(run)

    def _remember(self, run: bytes, count: int) -> int:
        if len(self._remembered) >= _MAX_CACHED_RUNS:
            self._remembered.clear()
        if len(run) <= _MAX_CACHED_RUN_LENGTH:
            self._remembered[run] = count
        return count


def token_count(
    spark: SparkSession, vocabulary_path: str | Path, text: Column | str
) -> Column:
    """Return a column of token counts, without BOS/EOS tokens, truncation or padding.

    A special token in the text counts as one token. Null is treated as empty. The vocabulary is
    read on the driver and broadcast, so executors do not need access to the file.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)
        for texts in batches:
            yield pa.array(
                [counter.count(text.as_py() or b"") for text in texts], pa.int64()
            )

    return count_tokens((F.col(text) if isinstance(text, str) else text).cast("binary"))


def count_tokens(
    docs: DataFrame, vocabulary_path: str | Path, limit: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and an `over_limit` flag for each row.

    Null and empty texts have zero bytes and tokens. Texts are never truncated; a piece of n bytes
    takes O(n log n) time. Null ids and duplicate rows are preserved, extra columns are ignored, and
    empty input produces empty output. Requires no shuffle.
    """
    counts = docs.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, vocabulary_path, "text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
