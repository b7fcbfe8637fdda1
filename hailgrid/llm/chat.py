"""Format conversations as training windows that fit a token budget, entirely in the JVM.

Conversations are split at turn boundaries using prefix sums of token counts. Each window starts
with the system turn and some overlapping history, so its first response has its prompt. Repeated
responses are masked out, so each contributes to the loss in exactly one window.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.chat_template import (
    BODY,
    CLOSE,
    TOKENS_PER_TURN,
    format_turn,
    parse_turns,
    unescape,
)
from hailgrid.llm.expressions import let, running_totals, word_count
from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.workspace import broadcast_if_small, materialize

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: `tokens` in total, with history capped by `history_turns` and `history_tokens`.

    Conversations longer than `section_tokens` are first split into sections of that size, which
    are windowed in separate tasks. Each section starts a new window.
    """

    tokens: int = 1024
    history_tokens: int = 384
    history_turns: int = 2
    section_tokens: int = 65_536

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens <= self.section_tokens:
            raise ValueError(
                "history must be smaller than a window, and a window fit a section"
            )


def format_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per window.

    `section` and `window` order the windows of a conversation. `text` is rendered with the chat
    template and has `n_tokens` tokens, where each turn counts as `tokens` (its word count by
    default) plus its template markers. The first `n_repeated` turns are context from earlier
    windows. `loss_spans` holds the `start` and `end` offsets (zero-based code points, end
    exclusive) of the text of each remaining assistant turn.

    Turns are never truncated or dropped: one that does not fit alongside the system turn gets a
    window without history, flagged `over_budget`. Only the first turn of a conversation can be its
    system turn. A null role or text is treated as empty, null turn numbers sort last, ties are
    broken by role and then text, and duplicate rows are kept as separate turns. Rows with a null
    `conv_id` form one conversation. Extra columns are ignored, and empty input gives empty output.
    """
    token_count = (
        word_count("text")
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    turns = conversations.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (token_count + TOKENS_PER_TURN).alias("tokens"),
    )
    sections = _group_into_sections(turns, budget).select(
        "conv_id",
        "section",
        "turns",
        F.array_prepend(running_totals(F.col("turns.tokens")), 0).alias("before"),
        F.expr("int(turns[0].role = 'system' AND turns[0].offset = 0) AS pinned"),
    )
    windows = F.transform(_compute_window_bounds(budget), _render_window)
    exploded = sections.select(
        "conv_id", "section", F.posexplode(windows).alias("window", "content")
    )
    result = exploded.select("conv_id", "section", "window", "content.*")
    return result.withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def _group_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect sorted `turns` per `conv_id` and `section`. Short conversations need one shuffle."""
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("offset", *_TURN_SORT_COLUMNS, "tokens", "own"))
    )
    totals = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("tokens").alias("tokens")
    )
    long_ids = totals.filter(F.col("tokens") > budget.section_tokens).select("long_id")
    long_ids = materialize(long_ids, "long-conversations")

    def group_as_single_section(df: DataFrame) -> DataFrame:
        grouped = df.selectExpr("*", "0L AS offset", "true AS own").groupBy("conv_id")
        return grouped.agg(
            F.lit(0).cast("long").alias("section"), sorted_turns.alias("turns")
        )

    if long_ids.isEmpty():
        return group_as_single_section(turns)
    long_ids = broadcast_if_small(long_ids)
    join_condition = F.expr("conv_id <=> long_id")
    long_sections = _assign_turns_to_sections(
        turns.join(long_ids, join_condition, "semi"), budget
    ).groupBy("conv_id", "section")
    return group_as_single_section(turns.join(long_ids, join_condition, "anti")).union(
        long_sections.agg(sorted_turns)
    )


def _assign_turns_to_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `section`, copying the system turn and recent history into later ones."""
    turns_with_ids = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id()), "long-turns"
    )
    assigned = ordered_scan(
        turns_with_ids,
        ["conv_id"],
        [*_TURN_SORT_COLUMNS, "copy"],
        offset=sum_before("tokens"),
    )
    assigned = assigned.withColumn(
        "section", F.expr(f"offset DIV {budget.section_tokens}")
    )
    assigned = materialize(assigned, "placed-turns")
    is_system = F.expr("offset = 0 AND role = 'system'")
    overlap_section = F.expr(
        f"(offset + {budget.history_tokens}) DIV {budget.section_tokens}"
    )
    history = assigned.filter(
        ~is_system & (overlap_section > F.col("section"))
    ).withColumn("section", overlap_section)
    later_sections = (
        assigned.filter("section > 0")
        .selectExpr("conv_id AS long_id", "section")
        .distinct()
    )
    system_turns = (
        assigned.filter(is_system)
        .drop("section")
        .join(later_sections, F.expr("conv_id <=> long_id"))
    )
    context_turns = history.unionByName(system_turns.drop("long_id")).withColumn(
        "own", F.lit(False)
    )
    return assigned.withColumn("own", F.lit(True)).unionByName(context_turns)


def _compute_window_bounds(budget: WindowBudget) -> Column:
    """Compute index ranges into `turns` per window: context [history, first), new [first, end)."""
    turns = F.col("turns")
    prefix_sums = F.col("before")
    pinned = F.col("pinned")

    def fits_budget(history_start: Column, end: Column) -> Column:
        return (
            prefix_sums[F.least(pinned, history_start)]
            + prefix_sums[end]
            - prefix_sums[history_start]
            <= budget.tokens
        )

    def start_window(first: Column) -> Column:
        def history_fits(history_start: Column) -> Column:
            within_limit = (
                prefix_sums[first] - prefix_sums[history_start] <= budget.history_tokens
            )
            return within_limit & fits_budget(history_start, first + 1)

        earliest = F.least(F.greatest(first - budget.history_turns, pinned), first)
        history_start = F.coalesce(
            F.array_min(F.filter(F.sequence(earliest, first), history_fits)), first
        )
        return F.struct(
            history_start.alias("history"),
            first.alias("first"),
            (first + 1).alias("end"),
        )

    def close_window(state: Column) -> Column:
        return F.array_append(state["closed"], state["open"])

    def add_turn(state: Column, index: Column) -> Column:
        extended = state.withField("open.end", index + 1)
        return F.when(
            fits_budget(state["open"]["history"], index + 1), extended
        ).otherwise(
            F.struct(
                close_window(state).alias("closed"), start_window(index).alias("open")
            )
        )

    bounds_schema = "struct<history int, first int, end int>"
    initial_state = F.struct(
        F.array().cast(f"array<{bounds_schema}>").alias("closed"),
        F.lit(None).cast(bounds_schema).alias("open"),
    )
    new_turn_indices = F.array_compact(
        F.transform(turns, lambda turn, index: F.when(turn["own"], index))
    )
    return F.array_compact(
        F.aggregate(new_turn_indices, initial_state, add_turn, close_window)
    )


def _render_window(cut: Column) -> Column:
    turns = F.col("turns")
    prefix_sums = F.col("before")
    pinned = F.least("pinned", cut["history"])
    window_turns = F.concat(
        F.slice(turns, 1, pinned),
        F.slice(turns, cut["history"] + 1, cut["end"] - cut["history"]),
    )
    n_repeated = pinned + cut["first"] - cut["history"]

    def render_turn(turn: Column, index: Column) -> Column:
        is_target = (turn["role"] == "assistant") & (index >= n_repeated)
        text = format_turn(turn["role"], turn["text"])
        return F.struct(text.alias("text"), is_target.alias("target"))

    def compute_loss_span(turn: Column, end: Column) -> Column:
        start = (
            end - F.length(turn["text"]) + F.instr(turn["text"], BODY) - 1 + len(BODY)
        )
        span = F.struct(start.alias("start"), (end - len(CLOSE)).alias("end"))
        return F.when(turn["target"], span)

    def assemble_window(rendered_turns: Column) -> Column:
        end_offsets = running_totals(
            F.transform(rendered_turns["text"], lambda text: F.length(text))
        )
        return F.struct(
            F.array_join(rendered_turns["text"], "").alias("text"),
            (
                prefix_sums[pinned]
                + prefix_sums[cut["end"]]
                - prefix_sums[cut["history"]]
            ).alias("n_tokens"),
            n_repeated.alias("n_repeated"),
            F.array_compact(
                F.zip_with(rendered_turns, end_offsets, compute_loss_span)
            ).alias("loss_spans"),
        )

    return let(F.transform(window_turns, render_turn), assemble_window)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's `text`, adding its new `turns` and the `targets` in its loss spans."""
    turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )

    def extract_target(span: Column) -> Column:
        return unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return windows.withColumns(
        {"turns": turns, "targets": F.transform("loss_spans", extract_target)}
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of the windows, for reconciliation with the source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`
    turns. `loss_sha256` hashes the `loss_chars` code points in the loss spans. A hash needs all its
    input in one row, so unlike formatting, this collects each conversation's text in one task.
    """
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    window_content = F.struct(
        "section",
        "window",
        F.array_join(serialized_turns, "").alias("turns"),
        F.array_join("targets", "").alias("loss"),
    )
    conversations = parse_windows(windows).groupBy("conv_id")
    aggregated = conversations.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(window_content)).alias("said"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    return aggregated.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(said.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(said.loss, ''))) AS loss_chars",
        "sha2(array_join(said.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )
