"""Credential scanning that uses ownership to distinguish live secrets from copied examples.

A regex cannot distinguish a documentation sample from a real key, but corpus statistics can:
examples appear under many unrelated owners, live credentials under one. Everything runs in the JVM.
The scan emits only offsets and hashes, so plaintext secrets are never shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.expressions import let, running_totals
from hailgrid.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose `value_group` captures a secret of at least `shortest` characters.

    `clues` are lowercase prefilter keywords. Every match must contain one, as texts with none are
    skipped.
    """

    name: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    value_group: int = 0
    shortest: int = 1


BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        clues=("passw", "secret", "token", "apikey", "api_key"),
        value_group=2,
        shortest=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", ("akia",)),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented token and key formats.
EXTRA_SECRET_PATTERNS = (
    SecretPattern(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36,}",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    ),
    SecretPattern("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    SecretPattern("google", r"\bAIza[A-Za-z0-9_-]{35}", ("aiza",)),
    SecretPattern("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    SecretPattern(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", (".eyj",)
    ),
    SecretPattern(
        "url", r"://[^\s/:@]++:([^\s/@]++)@", ("://",), value_group=1, shortest=6
    ),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+-----END [A-Z ]{1,40}-----",
        ("private key-----",),
    ),
)

SECRET_PATTERNS = BASE_SECRET_PATTERNS + EXTRA_SECRET_PATTERNS

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|(.)\1{5}"
)


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Find the leftmost, non-overlapping matches of one secret pattern.

    Offsets are the cumulative lengths of the matches and the text between them.
    """
    pattern = F.lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = running_totals(
            F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m))
        )
        return F.when(
            F.size(matches) > 0,
            F.array_compact(F.zip_with(matches, end_offsets, build_candidate)),
        )

    def build_candidate(match: Column, end: Column) -> Column:
        group = rule.value_group
        value = F.regexp_extract(match, rule.pattern, group) if group else match
        candidate = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(SECRET_PATTERNS.index(rule)).alias("rank"),
            end.alias("end"),
            F.lit(rule.name).alias("kind"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
        )
        return F.when(F.length(value) >= rule.shortest, candidate)

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def find_secret_candidates(text: Column) -> Column:
    """Return all matches sorted by `start`, then kind. Offsets are code points, `end` exclusive."""

    def scan_patterns(lowercase_text: Column) -> Column:
        matches_by_rule = (
            F.when(
                F.array_max(F.array(*map(lowercase_text.contains, rule.clues))),
                _find_matches(text, rule),
            )
            for rule in SECRET_PATTERNS
        )
        return F.sort_array(F.flatten(F.array_compact(F.array(*matches_by_rule))))

    return let(F.lower(text), scan_patterns)


def classify_by_ownership(candidates_df: DataFrame, example_owners: int) -> DataFrame:
    """Compute `n_owners`, `n_repositories` and `status` for each `value_hash`.

    A value is an "example" if it looks like a placeholder or has at least `example_owners` owners.
    Otherwise it is "live" if it has one owner, regardless of repository count, or "shared" if it
    has several. Each step partially aggregates before shuffling, so a hot key costs only one row
    per owner.
    """
    repositories_df = candidates_df.select(
        "value_hash", "placeholder", "owner", "repository"
    ).distinct()
    owners_df = repositories_df.groupBy("value_hash", "placeholder", "owner").count()
    counts_df = owners_df.groupBy("value_hash", "placeholder").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_example = F.col("placeholder") | (F.col("n_owners") >= example_owners)
    status = (
        F.when(is_example, "example")
        .when(F.col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    return counts_df.select(
        "value_hash", "n_owners", "n_repositories", status.alias("status")
    )


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    example_owners: int = 3,
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start, then `SECRET_PATTERNS` order.

    Each finding has the `kind`, `start` and `end` of the full match, plus the corpus-wide counts
    and status from `classify_by_ownership`. Offsets are zero-based code points, with `end`
    exclusive. Findings of different kinds may overlap.

    Null and empty texts have no findings, and long texts are scanned in full. Null counts as a
    single owner or repository. Duplicate rows each get their findings without inflating the counts.
    Null IDs pass through, extra columns are ignored, and empty input produces empty output.
    """
    row_id = F.monotonically_increasing_id()
    matches = find_secret_candidates(F.col("text"))
    scanned_df = docs.select(row_id, "doc_id", owner, repository, matches)
    scanned_df = materialize(
        scanned_df.toDF("row", "doc_id", "owner", "repository", "found"), "secrets"
    )
    candidates_df = scanned_df.select(
        "row", "doc_id", "owner", "repository", F.inline("found")
    )
    ownership_df = materialize(
        classify_by_ownership(candidates_df, example_owners), "secret-ownership"
    )
    finding = F.struct(
        "start", "rank", "end", "kind", "n_owners", "n_repositories", "status"
    )
    findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda f: f.dropFields("rank")
    )
    grouped_by_row = candidates_df.join(
        broadcast_if_small(ownership_df), "value_hash"
    ).groupBy("row", "doc_id")
    findings_df = grouped_by_row.agg(findings.alias("findings")).drop("row")
    return findings_df.union(
        scanned_df.filter(F.size("found") == 0).select("doc_id", F.array())
    )
