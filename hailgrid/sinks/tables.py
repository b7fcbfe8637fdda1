"""Parquet tables with idempotent incremental loads.

A load is a micro-batch or a scheduled batch, identified by an integer ID. Each load is written as a
separate part, so its write cost is independent of table size. Small parts are periodically
compacted. A part is committed by writing a manifest of the table's contents, and the latest
manifest defines the current state. Parts that it does not reference are overwritten by later
writes. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.operators.lookups import lookup_stored_rows, exclude_stored_keys
from hailgrid.sinks.parquet import write_table
from hailgrid.workspace import SharedPath, cached

_PARTS_PER_JOIN = 8
# Cap the size of a compaction to bound the work that a single load can trigger.
_MAX_JOINED_BYTES = 16 << 30

MergeRule = Callable[[str], Column]
"""Maps a column name to the aggregate that merges its stored and incoming values."""


def latest_by(*version_cols: str) -> MergeRule:
    """Return a merge rule that keeps the entire row with the highest version, including nulls."""
    sort_key = (
        F.col(version_cols[0]) if len(version_cols) == 1 else F.struct(*version_cols)
    )
    return lambda column: F.max_by(column, sort_key)


def merge_per_column(
    rules: Mapping[str, MergeRule], default: MergeRule = F.sum
) -> MergeRule:
    return lambda column: rules.get(column, default)(column)


class AppendTable:
    """A table that keeps every appended row. Files are sorted by `time_column` for data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str | None
    ):
        self.columns = [field.split()[0] for field in schema.split(",")]
        self._spark = spark
        self._schema = schema
        self._time = time_column
        self._root = SharedPath(spark, path)

    def read(self) -> DataFrame:
        return self._scan(self._note()["parts"])

    def read_last_load(self) -> DataFrame:
        """Return the rows added by the most recent load."""
        return self._scan(list(self._note()["parts"])[-1:])

    def missing_loads(self, load_ids: Iterable[int]) -> list[int]:
        """Return the IDs in `load_ids` that have not been committed yet."""
        committed = self._note()["loads"]
        return [
            i
            for i in load_ids
            if not any(first <= i <= last for first, last in committed)
        ]

    def append(self, df: DataFrame, *load_ids: int) -> None:
        """Append `df` under the given load IDs, unless they are already committed."""
        if self._are_new(load_ids):
            self._join_small_parts()
            self._write_part(df, load_ids)

    def append_unseen(
        self, df: DataFrame, load_id: int, keys: Sequence[str] | None = None
    ) -> None:
        """Append `df`, deduplicated against earlier loads on `keys` (all columns by default)."""
        if not self._note()["parts"]:
            self._write_part(df, [load_id])
        elif self._are_new([load_id]):
            self._join_small_parts()
            with cached(df):
                new_df = exclude_stored_keys(
                    df, self.read(), keys or self.columns, self._time
                )
                self._write_part(new_df, [load_id])

    def replace(self, df: DataFrame, load_id: int) -> None:
        """Replace the table's contents with `df`, which may be derived from this table."""
        if self._are_new([load_id]):
            self._write_part(df, [load_id], replacing=self._note()["parts"])

    def reduce(self, df: DataFrame) -> DataFrame:
        """Return the rows to keep during compaction. By default, all rows are kept."""
        return df

    def _are_new(self, load_ids: Sequence[int]) -> bool:
        missing_ids = self.missing_loads(load_ids)
        if 0 < len(missing_ids) < len(load_ids):
            raise ValueError(
                "rows must not mix loads that are already applied with new ones"
            )
        return bool(missing_ids)

    def _note(self) -> dict:
        """Read the latest manifest.

        It holds the table `version`, the sizes of its `parts` from oldest to newest, and the ID
        ranges of the committed `loads`.
        """
        manifest_paths = self._root.matching("part-*/_note-*.json")
        if not manifest_paths:
            return {"version": 0, "parts": {}, "loads": []}
        latest_path = max(manifest_paths, key=lambda path: path.rpartition("/")[2])
        return json.loads(SharedPath(self._spark, latest_path).text())

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._root}/{p}" for p in parts)
        )

    def _write_part(
        self, df: DataFrame, load_ids: Sequence[int], replacing: Iterable = ()
    ) -> None:
        manifest = self._note()
        # Reuse part names round-robin, which gives readers of a superseded part time to finish.
        version = manifest["version"] + 1
        ring_size = 32 * (len(manifest["parts"]) // 16 + 1)
        candidate_names = (f"part-{number % ring_size}" for number in count(version))
        part_name = next(
            name for name in candidate_names if name not in manifest["parts"]
        )
        part_dir = self._root / part_name
        df = df.to(self._scan([]).schema)
        write_table(
            df.sortWithinPartitions(self._time) if self._time else df, str(part_dir)
        )
        parts = {
            part: size
            for part, size in manifest["parts"].items()
            if part not in replacing
        }
        parts[part_name] = part_dir.size()
        manifest = {
            "version": version,
            "parts": parts,
            "loads": _merge_load_ranges(manifest["loads"], load_ids),
        }
        (part_dir / f"_note-{version:012}.json").write_new(json.dumps(manifest))

    def _join_small_parts(self) -> None:
        """Compact small parts into one.

        Their total size must be at least twice that of the largest, to limit write amplification.
        """
        sizes = self._note()["parts"]
        parts_by_size = sorted(sizes, key=sizes.get)
        small_parts = []
        for i, total_bytes in enumerate(accumulate(map(sizes.get, parts_by_size))):
            if 2 * sizes[parts_by_size[i]] <= total_bytes <= _MAX_JOINED_BYTES:
                small_parts = parts_by_size[: i + 1]
        if len(small_parts) >= _PARTS_PER_JOIN:
            compacted_df = self.reduce(self._scan(small_parts))
            # The hash splits a heavily skewed timestamp across partitions.
            sort_keys = [self._time or F.lit(0), F.xxhash64(*self.columns)]
            self._write_part(
                compacted_df.repartitionByRange(*sort_keys), [], replacing=small_parts
            )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Null is treated as a regular key value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_rule: MergeRule,
        time_column: str | None,
    ):
        if time_column is not None and time_column not in keys:
            raise ValueError(f"the time column {time_column} must be one of the keys")
        super().__init__(spark, path, schema, time_column)
        self.keys, self._merge = list(keys), merge_rule

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key using the table's merge rule."""
        aggs = [
            self._merge(name).alias(name)
            for name in self.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*aggs).select(*self.columns)

    def upsert(self, df: DataFrame, *load_ids: int) -> None:
        """Upsert `df` under the given load IDs. It must have at most one row per key."""
        self.append(df, *load_ids)

    def read(self) -> DataFrame:
        parts = self._note()["parts"]
        return self.reduce(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `df`."""
        return self.reduce(
            lookup_stored_rows(df, super().read(), self.keys, self._time)
        )


def _merge_load_ranges(
    ranges: Iterable[Sequence[int]], load_ids: Iterable[int]
) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted([*map(tuple, ranges), *((i, i) for i in set(load_ids))]):
        if merged and first == merged[-1][1] + 1:
            first = merged.pop()[0]
        merged.append([first, last])
    return merged
