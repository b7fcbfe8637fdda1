"""Tests for table sinks: idempotent loads, recovery from interrupted writes and I/O cost."""

from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, HOUR
from hailgrid.operators import lookups
from hailgrid.plans import congestion, index, loads
from hailgrid.sinks.tables import AppendTable, KeyedTable
from hailgrid.sources.tables import TableReader
from hailgrid.workspace import SharedPath
from tests.building import MIDNIGHT_MS, exported, trip, write_data
from tests.comparing import collect_sorted_rows
from tests.observing import list_data_files, count_parquet_rows

SCHEMA = "ts bigint, cell string, total bigint"


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["ts", "cell"], F.sum, "ts")


def frame(spark, *rows):
    values = ", ".join(str(row).replace("None", "NULL") for row in rows)
    return spark.sql(f"VALUES {values} AS rows(ts, cell, total)").coalesce(1)


def stop(*_):
    raise InterruptedError


def test_upsert_merges_by_key_without_rewriting_files(spark, totals, tmp_path):
    assert collect_sorted_rows(totals.read()) == []
    totals.upsert(frame(spark, (0, None, 1), (0, "a", None), (DAY, "a", 5)), 0)
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        totals.upsert(frame(spark, (0, None, 2), (0, "b", 3)), 1)
    assert collect_sorted_rows(totals.read()) == [
        (0, None, 3),
        (0, "a", None),
        (0, "b", 3),
        (DAY, "a", 5),
    ]
    assert (
        initial_files < list_data_files(tmp_path)
        and count_parquet_rows(list_data_files(tmp_path) - initial_files) == 2
    )
    assert totals.missing_loads(range(-1, 3)) == [-1, 2]
    with pytest.raises(ValueError, match="already applied"):
        totals.upsert(frame(spark, (0, "b", 3)), 1, 2)


@pytest.mark.parametrize("earlier_loads", [1, 8])
@pytest.mark.parametrize("next_loads", [(1, 2), (2, 1)])
def test_interrupted_upsert_is_applied_once_on_retry(
    spark, totals, monkeypatch, earlier_loads, next_loads
):
    """With eight earlier loads, the interruption occurs during compaction."""
    for load_id in range(earlier_loads):
        totals.upsert(frame(spark, (0, "a", 1)), -load_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_new", stop)
        totals.upsert(frame(spark, (0, "a", 10)), 1)
    assert collect_sorted_rows(totals.read()) == [(0, "a", earlier_loads)]
    for load_id in next_loads:
        totals.upsert(frame(spark, (0, "a", 10**load_id)), load_id)
    assert collect_sorted_rows(totals.read()) == [(0, "a", 110 + earlier_loads)]


def test_small_loads_are_compacted_without_rewriting_large_part(
    spark, totals, tmp_path
):
    large_df = spark.range(50_000, numPartitions=1)
    totals.upsert(large_df.selectExpr("id AS ts", "uuid() AS cell", "0 AS total"), 0)
    large_part_files = list_data_files(tmp_path)
    for load_id in range(1, 101):
        late_rows = (
            (load_id * HOUR - hours_late * HOUR, "a", 1) for hours_late in range(25)
        )
        totals.upsert(frame(spark, *late_rows), load_id)
    assert (
        large_part_files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path)) <= 32
    )
    assert len(totals.read().inputFiles()) <= 10
    assert collect_sorted_rows(totals.read().selectExpr("count(*)", "sum(total)")) == [
        (50_124, 2500)
    ]


def test_key_lookup_pushes_down_timestamp_filters(spark, totals, capsys):
    totals.upsert(
        frame(spark, (5, "a", 1), (HOUR, "a", 2), (DAY, "a", 3), (None, "a", 4)), 0
    )
    matched_df = totals.read_keys_of(
        frame(spark, (5, "a", 0), (DAY, "a", 0), (None, "a", 0))
    )
    matched_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(ts,5),LessThanOrEqual(ts,5))" in capsys.readouterr().out
    )
    assert collect_sorted_rows(matched_df) == [
        (None, "a", 4),
        (5, "a", 1),
        (DAY, "a", 3),
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_append_unseen_deduplicates_across_loads_and_is_idempotent(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(lookups, "MOST_BROADCAST_KEYS", broadcast_keys)
    table = AppendTable(spark, str(tmp_path), SCHEMA, "ts")
    table.append_unseen(frame(spark, (0, None, 1)), 0)
    for _ in range(2):
        table.append_unseen(frame(spark, (0, None, 1), (0, "a", 1), (-1, None, 1)), 1)
        assert collect_sorted_rows(table.read_last_load()) == [
            (-1, None, 1),
            (0, "a", 1),
        ]
    assert collect_sorted_rows(table.read()) == [
        (-1, None, 1),
        (0, None, 1),
        (0, "a", 1),
    ]


def test_backfill_overwrites_only_selected_days(spark, tmp_path):
    def make_trip_history(miles):
        pickup_times = (MIDNIGHT_MS, MIDNIGHT_MS + DAY)
        rows = [
            exported(trip(pickup_epoch=pickup_ts, trip_distance=miles))
            for pickup_ts in pickup_times
        ]
        return TableReader(
            spark, write_data(tmp_path / str(miles), trip_csv=rows)
        ).trip_history()

    path = str(tmp_path / "table")
    congestion.backfill(make_trip_history(1), path)
    for _ in range(2):
        backfilled_df = congestion.backfill(
            make_trip_history(2), path, [date(2024, 3, 26)]
        )
    assert collect_sorted_rows(
        backfilled_df.select("report_day", "total_distance")
    ) == [
        (date(2024, 3, 25), 1.0),
        (date(2024, 3, 26), 2.0),
    ]
    remaining_df = congestion.backfill(
        make_trip_history(3).limit(0), path, [date(2024, 3, 25)]
    )
    assert collect_sorted_rows(remaining_df.select("report_day", "total_distance")) == [
        (date(2024, 3, 26), 2.0)
    ]
