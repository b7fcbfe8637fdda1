"""Tests for dispatch, nearest-driver search and staging points against reference results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hailgrid.plans.nearest import find_nearest_drivers
from hailgrid.queries import fleet
from tests.brute_force import closest_first
from tests.building import make_booking, make_ping, make_record, write_data
from tests.comparing import collect_sorted_rows, select_rows
from tests.observing import sum_shuffle_metric, using_settings

PATCH_CENTRE = (45.02, -33.71)


def count_shuffled_rows(df) -> int:
    """Count shuffle records written with auto-broadcast joins disabled to simulate large tables."""
    with using_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return sum_shuffle_metric(df, "shuffleRecordsWritten")


def test_nearest_driver_handles_null_timestamps_and_missing_or_duplicate_ids(
    spark, tmp_path
):
    distant_location = (10, 10)
    bookings = [
        make_record(1, 2, make_booking("B1")),
        make_record(1, 902, make_booking("B1", distant_location)),
        (2, None, *make_record(2, 2, make_booking("B2"))[2:]),
        make_record(3, 62, make_booking(None)),
        make_record(4, 122, make_booking("B4")),
        make_record(5, 2, make_booking("B5", (None, 1))),
        make_record(None, 2, make_booking("B6")),
    ]
    pings = [
        *[make_record(11, 1, make_ping("D1"))] * 2,
        make_record(12, 901, make_ping("D1", distant_location)),
        make_record(13, 901, make_ping("", distant_location)),
        make_record(None, 61, make_ping("D2")),
        (9, None, *make_record(9, 1, make_ping("D3"))[2:]),
        make_record(10, 1, make_ping(None)),
    ]
    data_dir = write_data(tmp_path, booking_topic=bookings, ping_topic=pings)
    assert collect_sorted_rows(fleet.nearest_available_driver(spark, data_dir)) == [
        (None, 11, "D1", 0, 1),
        (1, 11, "D1", 0, 2),
        (2, None, None, None, 0),
        (3, None, None, None, 1),
        (4, None, None, None, 0),
    ]


def test_nearest_driver_handles_empty_topic(spark, tmp_path):
    no_pings_dir = write_data(
        tmp_path / "no-pings", booking_topic=[make_record(1, 0, make_booking("B1"))]
    )
    no_bookings_dir = write_data(
        tmp_path / "no-bookings", ping_topic=[make_record(1, 0, make_ping("D1"))]
    )
    assert collect_sorted_rows(fleet.nearest_available_driver(spark, no_pings_dir)) == [
        (1, None, None, None, 0)
    ]
    assert (
        collect_sorted_rows(fleet.nearest_available_driver(spark, no_bookings_dir))
        == []
    )


def test_interior_records_are_not_replicated_to_neighbouring_blocks(spark, tmp_path):
    bookings = [
        make_record(n, 60 * n + 12, make_booking(f"B{n}", PATCH_CENTRE))
        for n in range(200)
    ]
    pings = [
        make_record(n, 60 * n + 9, make_ping(f"D{n}", PATCH_CENTRE))
        for n in range(1000)
    ]
    data_dir = write_data(tmp_path, booking_topic=bookings, ping_topic=pings)
    nearest_df = fleet.nearest_available_driver(spark, data_dir)
    assert count_shuffled_rows(nearest_df) <= len(pings) + 3 * len(bookings)


def test_candidate_pairs_are_shuffled_once(spark, tmp_path):
    bookings = [
        make_record(n, 12, make_booking(f"B{n}", PATCH_CENTRE)) for n in range(200)
    ]
    pings = [make_record(n, 9, make_ping(f"D{n}", PATCH_CENTRE)) for n in range(50)]
    data_dir = write_data(tmp_path, booking_topic=bookings, ping_topic=pings)
    nearest_df = fleet.nearest_available_driver(spark, data_dir)
    assert collect_sorted_rows(nearest_df) == [(n, 0, "D0", 0, 50) for n in range(200)]
    assert count_shuffled_rows(nearest_df) <= len(pings) + len(bookings) + len(
        pings
    ) * len(bookings)


def test_dispatch_matches_closest_pairs_first(spark, data_dir):
    records = select_rows(
        """SELECT record_id, record_ts, geohash, 0, booking_id, booking_latitude, booking_longitude
        FROM live_bookings WHERE placed AND booking_id IS NOT NULL
        UNION ALL
        SELECT record_id, record_ts, geohash, 1, driver_id, driver_latitude, driver_longitude
        FROM free_sightings""",
        data_dir,
    )
    groups = defaultdict(lambda: ({}, {}))
    for _, record_ts, cell, side, entity_id, *coords in sorted(records):
        groups[(record_ts // 10_000 + 1) * 10_000, cell][side].setdefault(
            entity_id, coords
        )
    expected = [
        (*group_key, booking_id, *match)
        for group_key, sides in groups.items()
        for booking_id, match in closest_first(*sides).items()
    ]
    assert collect_sorted_rows(fleet.dispatch_matching(spark, data_dir)) == sorted(
        expected
    )


def test_staging_points_match_ten_kmeans_iterations(spark, data_dir):
    records = select_rows(
        """SELECT geohash, booking_latitude, booking_longitude FROM live_bookings
        WHERE booking_latitude BETWEEN 44.8 AND 45.2
            AND booking_longitude BETWEEN -34.05 AND -33.45""",
        data_dir,
    )
    cells = np.array([r[0] for r in records])
    coords = np.array([r[1:] for r in records])
    top_cells = sorted(Counter(cells).items(), key=lambda item: (-item[1], item[0]))[
        :20
    ]
    centroids = np.array([coords[cells == cell].mean(axis=0) for cell, _ in top_cells])
    for _ in range(10):
        labels = (np.square(coords[:, None] - centroids) @ [1, 0.5]).argmin(axis=1)
        for cluster_id in set(labels):
            centroids[cluster_id] = coords[labels == cluster_id].mean(axis=0)
    expected = [
        (n + 1, *centroid, (labels == n).sum()) for n, centroid in enumerate(centroids)
    ]
    points = collect_sorted_rows(fleet.driver_staging_points(spark, data_dir))
    np.testing.assert_allclose(points, expected, 1e-11)
