"""Reference implementations in plain DuckDB SQL that the corpus queries are tested against.

The SQL favours obvious correctness over performance, and assumes ids are unique.
"""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


# These cover every output column of their query.
SIMILARITY_GROUPS = _load_sql("similarity_groups")
ARCHIVED_PAGES = _load_sql("archived_pages")

# These cover only the leading columns, which are implementation-independent.
TEXT_MEASURES = _load_sql("text_measures")
BASE_SECRETS = _load_sql("base_secrets")
BENCHMARK_HITS = _load_sql("benchmark_hits")
MIX_TARGETS = _load_sql("mix_targets")
