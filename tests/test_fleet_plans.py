"""Tests for booking-to-trip matching and shift planning against reference implementations."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from hailgrid.operators.chaining import add_chain_heads
from hailgrid.plans.fulfilment import match_bookings_to_trips
from hailgrid.plans.shifts import build_shift_plan
from hailgrid.sources.tables import TableReader
from tests.brute_force import max_matching_size, haversine_metres
from tests.building import MIDNIGHT_MS, make_booking, make_record, trip, write_data
from tests.comparing import collect_sorted_rows, select_rows
from tests.observing import table_sizes, using_settings


def simulate_sequential_dispatch(data_dir: str) -> list[tuple]:
    requests_sql = """SELECT record_ts, booking_id, geohash FROM live_bookings
        WHERE placed AND booking_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY record_us, record_id) = 1"""
    trips_sql = """SELECT pickup_epoch, min(record_id), pickup_geohash FROM live_trips
        WHERE is_valid GROUP BY payload, pickup_epoch, pickup_geohash"""
    pending, matched = defaultdict(list), []
    for request_ts, booking_id, cell in sorted(select_rows(requests_sql, data_dir)):
        pending[cell].append((booking_id, request_ts, cell))
    for pickup_ts, record_id, cell in sorted(select_rows(trips_sql, data_dir)):
        if request := next(
            (r for r in pending[cell] if 0 <= pickup_ts - r[1] <= 600_000), None
        ):
            pending[cell].remove(request)
            matched.append((*request, record_id, pickup_ts - request[1]))
    return sorted(
        matched + [(*r, None, None) for queue in pending.values() for r in queue]
    )


def test_bookings_are_matched_in_fifo_order(spark, data_dir):
    tables = TableReader(spark, data_dir)
    assert collect_sorted_rows(
        match_bookings_to_trips(tables.bookings(), tables.trips())
    ) == simulate_sequential_dispatch(data_dir)


def test_fifo_order_is_preserved_across_blocks(spark, tmp_path, many_partitions):
    """A single queue alternates between excess requests and excess trips, with many timestamp ties."""
    rng = random.Random(3)

    def sample_minutes(busy_hours: list[int]) -> list[int]:
        return [
            60 * rng.choice([*range(6), *busy_hours]) + rng.randrange(60)
            for _ in range(700)
        ]

    data_dir = write_data(
        tmp_path,
        booking_topic=[
            make_record(n, 60 * m, make_booking(f"B{n}"))
            for n, m in enumerate(sample_minutes([0, 3]))
        ],
        trip_topic=[
            make_record(
                n, 0, trip(pickup_epoch=MIDNIGHT_MS + 60_000 * m, fare_amount=n % 9)
            )
            for n, m in enumerate(sample_minutes([1, 5]))
        ],
    )
    tables = TableReader(spark, data_dir)
    matched_df = match_bookings_to_trips(
        tables.bookings(), tables.trips(), block_size=9
    )
    assert collect_sorted_rows(matched_df) == simulate_sequential_dispatch(data_dir)


def assert_valid_shifts(
    spark, data_dir: str, share_of_most: float, **limits: int
) -> None:
    usable_trips_sql = """SELECT pickup_epoch, min(record_id), dropoff_epoch,
            [pickup_latitude, pickup_longitude] AS pickup,
            [dropoff_latitude, dropoff_longitude] AS dropoff
        FROM live_trips WHERE is_usable
        GROUP BY payload, pickup_epoch, dropoff_epoch, pickup, dropoff"""
    trips = sorted(select_rows(usable_trips_sql, data_dir))
    start_times = [start for start, *_ in trips]
    successors = {
        trip_id: {
            next_id
            for start, next_id, _, pickup, _ in trips[
                bisect_left(start_times, end) : bisect_right(start_times, end + 900_000)
            ]
            if haversine_metres(dropoff, pickup) * 200 <= start - end
        }
        for _, trip_id, end, _, dropoff in trips
    }
    plan = collect_sorted_rows(
        build_shift_plan(TableReader(spark, data_dir).trips(), **limits)
    )
    assert [trip_id for trip_id, _, _ in plan] == sorted(successors)
    links = {
        trip_id: previous_id
        for trip_id, previous_id, _ in plan
        if previous_id is not None
    }
    assert (
        len(set(links.values()))
        == len(links)
        >= share_of_most * max_matching_size(successors)
        > 0
    )
    assert all(
        trip_id in successors[previous_id] for trip_id, previous_id in links.items()
    )
    assert all(
        successors[last_id] <= links.keys()
        for last_id in successors.keys() - links.values()
    )
    shift_by_trip = {trip_id: shift_id for trip_id, _, shift_id in plan}
    assert all(
        shift_id == shift_by_trip.get(previous_id, trip_id)
        for trip_id, previous_id, shift_id in plan
    )


def test_shift_plan_is_feasible_complete_and_near_optimal(spark, data_dir):
    assert_valid_shifts(spark, data_dir, share_of_most=0.99)


def test_shift_plan_stays_near_optimal_above_task_limit(spark, tmp_path):
    rng = random.Random(4)

    def sample_location() -> tuple[float, float]:
        """Return a random point near the antimeridian, on either side of it."""
        return rng.gauss(45, 0.02), (rng.gauss(0, 0.03) % 360) - 180

    trips = [
        trip(
            sample_location(),
            sample_location(),
            rng.randrange(2, 15),
            pickup_epoch=rng.randrange(7_200_000),
        )
        for _ in range(3000)
    ]
    data_dir = write_data(
        tmp_path, trip_topic=[make_record(n, 0, t) for n, t in enumerate(trips)]
    )
    assert_valid_shifts(spark, data_dir, share_of_most=0.95, task_limit=600)


def test_planning_long_shifts_has_bounded_write_amplification(spark, tmp_path):
    """Ten cars in separate locations each make 300 consecutive trips."""
    trips = [
        trip(
            (car, 5.0),
            (car, 5.0),
            15,
            pickup_epoch=MIDNIGHT_MS + trip_index * 1_200_000,
        )
        for trip_index in range(300)
        for car in range(10)
    ]
    data_dir = write_data(
        tmp_path, trip_topic=[make_record(n, 0, t) for n, t in enumerate(trips)]
    )
    with table_sizes() as rows_written:
        plan = collect_sorted_rows(
            build_shift_plan(TableReader(spark, data_dir).trips())
        )
    assert plan == [(n, n - 10 if n >= 10 else None, n % 10) for n in range(3000)]
    assert sum(rows_written) < 8 * len(trips)


def test_chain_heads_are_resolved_across_runs_and_partitions(spark, many_partitions):
    rng = random.Random(5)
    links = []
    expected = []
    chains = defaultdict(list)
    for time, node_id in enumerate(rng.sample(range(-1000, 1000), 1500)):
        chain = chains[int(rng.expovariate(0.2))]
        if chain:
            links.append((node_id, time // 4, chain[-1]))
            expected.append((node_id, chain[-1], chain[0]))
        chain.append(node_id)
    links = spark.createDataFrame(links, "id bigint, time bigint, previous bigint")
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert collect_sorted_rows(add_chain_heads(links, run_size=40)) == sorted(
            expected
        )
    assert collect_sorted_rows(add_chain_heads(links.limit(0))) == []
