"""Tests for request and driver counts per cell neighbourhood and per batch."""

import random

import pytest

from hailgrid.functions.geo import GEOHASH_ALPHABET
from hailgrid.plans.loads import reconcile_surge_stores
from hailgrid.queries.loads import surge_sink_reconcile
from hailgrid.queries.surge import surge_neighbourhood
from hailgrid.sources.tables import TableReader
from tests.building import MIDNIGHT_MS, make_pair, make_record, write_data
from tests.comparing import collect_sorted_rows
from tests.observing import sum_shuffle_metric


def test_ids_in_busy_cells_are_not_replicated_per_neighbour(spark, tmp_path):
    cells = [f"g2000{digit}" for digit in GEOHASH_ALPHABET]
    records = [
        make_record(n, 0, make_pair(cells[n % 32], f"B{n}", f"D{n}"))
        for n in range(4000)
    ]
    counts_df = surge_neighbourhood(spark, write_data(tmp_path, surge_topic=records))
    assert sum_shuffle_metric(counts_df, "shuffleRecordsWritten") < 5 * len(records)


def test_reconciliation_shuffles_each_pair_once(spark, tmp_path):
    records = [
        make_record(
            n, n, make_pair("g20000", f"B{n}", f"D{n % 3}"), arrival=n + n % 2 * 60
        )
        for n in range(1000)
    ]
    mismatches_df = surge_sink_reconcile(
        spark, write_data(tmp_path, surge_topic=records)
    )
    assert mismatches_df.count() == 100
    assert sum_shuffle_metric(mismatches_df, "shuffleRecordsWritten") == len(records)


def test_skewed_key_is_preaggregated_before_shuffle(spark, tmp_path):
    records = [
        make_record(n, 0, make_pair(None, "B1", f"D{n % 3}"), arrival=n % 2 * 60)
        for n in range(3000)
    ]
    pairs_df = TableReader(
        spark, write_data(tmp_path, surge_topic=records)
    ).surge_pairs()
    mismatches_df = reconcile_surge_stores(pairs_df, crowd_size=1000)
    assert collect_sorted_rows(mismatches_df.drop("reporting_ts")) == [
        (None, 2, 1, 3, 2, 6, 1, 3)
    ]
    assert (
        sum_shuffle_metric(mismatches_df, "shuffleRecordsWritten") < len(records) / 10
    )


def test_reconciliation_handles_nulls_and_duplicate_records(spark, tmp_path):
    def nullify_field(field_index: int, row: tuple) -> tuple:
        return (*row[:field_index], None, *row[field_index + 1 :])

    record_time_index, arrival_time_index = 1, 2
    records = [
        *[make_record(1, 0, make_pair(None, "B1", ""))] * 2,
        make_record(2, 0, None, arrival=30),
        make_record(3, 0, make_pair("", "B1", "D1")),
        make_record(4, 0, make_pair("", "B1", "d1"), arrival=30),
        nullify_field(arrival_time_index, make_record(5, 0, make_pair("", "B2", None))),
        nullify_field(
            record_time_index, make_record(6, 0, make_pair("g20000", None, "D1"))
        ),
        nullify_field(
            record_time_index,
            make_record(7, 0, make_pair("g20000", None, "D1"), arrival=30),
        ),
        # Neither key is a mismatch: one has no IDs, and the other has only one known batch.
        make_record(8, 0, make_pair("g20001", None, None)),
        make_record(9, 0, make_pair("g20001", None, None), arrival=30),
        make_record(10, 0, make_pair("g20002", "B1", "D1")),
        nullify_field(
            arrival_time_index, make_record(11, 0, make_pair("g20002", "B2", "D2"))
        ),
    ]
    mismatches_df = surge_sink_reconcile(
        spark, write_data(tmp_path, surge_topic=records)
    )
    assert collect_sorted_rows(mismatches_df) == [
        (None, "g20000", 2, 0, 1, 0, 2, 0, 1),
        (MIDNIGHT_MS + 10_000, None, 2, 1, 1, 1, 1, 0, 0),
        (MIDNIGHT_MS + 10_000, "", 2, 2, 2, 2, 2, 1, 1),
    ]


def test_empty_topic_has_no_mismatches(spark, tmp_path):
    assert collect_sorted_rows(surge_sink_reconcile(spark, write_data(tmp_path))) == []
