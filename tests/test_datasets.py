"""Tests for dataset generation from CSV files, ordered export, and replay."""

import json
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hailgrid.functions.clock import DAY
from hailgrid.plans import datasets, replay
from hailgrid.queries import datasets as queries
from hailgrid.sources.brokers import FolderBroker
from hailgrid.sources.exports import split_trip_lines
from hailgrid.sources.lines import read_numbered_lines
from hailgrid.sources.tables import TableReader
from hailgrid.sources.topics import TRIPS
from tests.building import MIDNIGHT_MS, exported, trip, write_data
from tests.comparing import collect_sorted_rows, select_rows
from tests.observing import list_data_files, count_files_scanned, using_settings


def read_json_lines(directory: Path) -> list[dict]:
    files = sorted(directory.glob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def is_within_sampling_tolerance(
    sample_size: int, candidate_count: int, fraction: float
) -> bool:
    return abs(sample_size - candidate_count * fraction) <= 3 * math.sqrt(
        candidate_count
    )


def test_datasets_are_complete_sorted_and_overwritten(
    spark, many_partitions, csv_files, tmp_path
):
    output = tmp_path / "datasets"
    (output / "trips").mkdir(parents=True)
    (output / "trips" / "part-99999.json").write_text('{"pickup_epoch": 1}\n')
    report = datasets.generate_datasets(spark, *csv_files, str(output))
    expected = {
        "trips": ("pickup_epoch", 302, 1),
        "booking-requests": ("booking_time_epoch", 1208, 0.4),
        "driver-ping": ("driver_last_ping", 906, 0.5),
        "weather": ("start_epoch", 1, 1),
    }
    assert report.count() == 4
    for dataset, candidate_rows, written_rows in report.collect():
        time_field, expected_candidates, fraction = expected[dataset]
        times = [line[time_field] for line in read_json_lines(output / dataset)]
        assert (candidate_rows, written_rows) == (expected_candidates, len(times))
        assert is_within_sampling_tolerance(written_rows, expected_candidates, fraction)
        assert fraction < 1 or written_rows == expected_candidates
        assert times == sorted(times, key=lambda time: (time is not None, time))
    assert len(list((output / "trips").glob("part-*"))) > 1
    assert read_json_lines(output / "weather") == [
        {
            "start_epoch": MIDNIGHT_MS + 3_600_000,
            "end_epoch": MIDNIGHT_MS + 7_199_999,
            "temperature": 41.5,
            "dew_point": 30.0,
            "humidity": None,
            "wind_speed": None,
            "condition": "Light Rain",
        }
    ]


def test_typed_trips_are_cached_during_write_and_unpersisted_after(
    spark, csv_files, tmp_path, monkeypatch
):
    captured = []
    original_write_trips = datasets.write_trips

    def write_trips_spy(trips, folder):
        captured.extend((trips, trips.storageLevel))
        original_write_trips(trips, folder)

    monkeypatch.setattr(datasets, "write_trips", write_trips_spy)
    datasets.generate_datasets(spark, *csv_files, str(tmp_path / "datasets"))
    trips, storage_level_during_write = captured
    assert storage_level_during_write.useMemory and not trips.storageLevel.useMemory


def test_sampled_pings_only_include_available_drivers(spark, sample_data):
    flags = queries.driver_pings_dataset(spark, sample_data).select("driver_available")
    assert collect_sorted_rows(flags.distinct()) == [(1,)]


SAMPLED_DATASETS = [
    (queries.booking_requests_dataset, "B", 0.4, ["pp", "dp", "pd", "dd"]),
    (queries.driver_pings_dataset, "D", 0.5, ["pp", "dd", "pd"]),
]


def count_candidates(data_dir: str, combinations: list[str]) -> Counter:
    """Count candidate events by time and location.

    Each combination is two letters that select the source of the time and of the location,
    in that order: `p` for pickup or `d` for dropoff.
    """
    column_prefixes = {"p": "pickup", "d": "dropoff"}
    selects = (
        "SELECT {0}_epoch, {1}_latitude, {1}_longitude, {1}_geohash FROM exported_trips".format(
            *map(column_prefixes.get, combination)
        )
        for combination in combinations
    )
    return Counter(select_rows(" UNION ALL ".join(selects), data_dir))


@pytest.mark.parametrize("query, prefix, share, combinations", SAMPLED_DATASETS)
def test_samples_expected_fraction_of_candidate_events(
    spark, data_dir, query, prefix, share, combinations
):
    rows = query(spark, data_dir).collect()
    candidates = count_candidates(data_dir, combinations)
    assert Counter(row[1:5] for row in rows) <= candidates
    assert is_within_sampling_tolerance(len(rows), candidates.total(), share)
    assert all(
        row[0][0] == prefix and 1 - share <= int(row[0][1:]) / 1e9 < 1 for row in rows
    )


@pytest.mark.parametrize("query, prefix, share, combinations", SAMPLED_DATASETS)
def test_duplicate_trips_are_sampled_independently_and_deterministically(
    spark, tmp_path, query, prefix, share, combinations
):
    data_dir = write_data(
        tmp_path, trip_csv=[exported(trip(dropoff=(45.1, -33.6)))] * 3000
    )
    rows = collect_sorted_rows(query(spark, data_dir))
    sample_counts = Counter(row[1:5] for row in rows)
    assert sample_counts.keys() == count_candidates(data_dir, combinations).keys()
    assert all(
        is_within_sampling_tolerance(count, 3000, share)
        for count in sample_counts.values()
    )
    assert rows == collect_sorted_rows(query(spark, data_dir))


def test_export_is_globally_sorted_across_files(
    spark, many_partitions, data_dir, tmp_path
):
    positions = replay.export_in_pickup_order(
        TableReader(spark, data_dir).records(TRIPS), str(tmp_path)
    )
    records = select_rows(
        "SELECT pickup_epoch, record_id, payload FROM live_trips", data_dir
    )
    records.sort(key=lambda row: (row[0] is not None, *row[:2]))
    lines = read_json_lines(tmp_path)
    assert [
        (line["pickup_epoch"], line["record_id"], line["payload"]) for line in lines
    ] == records
    assert collect_sorted_rows(positions) == sorted(
        (r, e, n) for n, (e, r, _) in enumerate(records, start=1)
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {n}" if n % 9 else "" for n in range(500)]
    (tmp_path / "a.json").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.json").write_text("\n".join(lines[100:]))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(numbered_df.select("line_number", "line_text")) == list(
        enumerate(lines)
    )


def test_split_trip_lines_handles_long_fields_and_many_columns(spark):
    # Synthetic lines, deliberately oversized or malformed.
    lines = ["," * 30_000, "," * 10 + '"' + 'a"",' * 20_000 + '"', 'a,"unclosed']
    lines_df = spark.createDataFrame(
        [("f", line) for line in lines], ["file_name", "line_text"]
    )
    parsed_df = split_trip_lines(lines_df).selectExpr("length(remarks)", "malformed")
    assert collect_sorted_rows(parsed_df) == [
        (None, True),
        (None, True),
        (60_000, False),
    ]


class FakeClock:
    """Clock advanced only by `sleep`, which calls `on_sleep` and adds `delay` extra seconds."""

    def __init__(self, on_sleep=lambda seconds: None, delay: float = 0):
        self._now = 0.0
        self._on_sleep = on_sleep
        self._delay = delay

    def monotonic(self) -> float:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._on_sleep(seconds)
        self._now += seconds + self._delay


def test_replay_publishes_in_bursts_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    lines = [
        '{"a": "x ", "b": null} \r',
        "{bad",
        '{"a": 123456789012345678901, "b": true}',
        '{"a": 1.0, "b": 1}',
        '{"a": "7", "b": 1, "b": false}',
    ]
    (tmp_path / "data.json").write_text("\n".join(lines), newline="")
    broker = FolderBroker(spark, str(tmp_path))
    quarantine_path = str(tmp_path / "quarantine")
    pauses = []
    clock = FakeClock(
        lambda seconds: pauses.append((seconds, broker.read("topic").count()))
    )
    replayer = replay.Replay(
        broker, replay.RateLimit(burst_size=2, pause_seconds=3), quarantine_path, 0
    )
    replayer.send_dataset(
        str(tmp_path / "data.json"), replay.Route("topic", ("a", "b")), clock
    )
    assert pauses == [(3, 1), (3, 2)]
    published_df = broker.read("topic").selectExpr(
        "unix_seconds(record_time)", "record_key", "payload"
    )
    assert collect_sorted_rows(published_df) == [
        (0, "x ,None", '{"a": "x ", "b": null}'),
        (3, "123456789012345678901,True", lines[2]),
        (6, "7,False", lines[4]),
    ]
    quarantined_df = spark.read.parquet(quarantine_path).select("line_number", "reason")
    assert collect_sorted_rows(quarantined_df) == [(1, "bad_json"), (3, "bad_key")]


def replay_numbers(
    spark, base_dir: Path, rate_limit: replay.RateLimit, **timing
) -> FolderBroker:
    """Replay the numbers 0-299 under three keys from two files, the second larger than the first."""
    (base_dir / "data").mkdir(exist_ok=True)
    for name, numbers in (("a", range(40)), ("b", range(40, 300))):
        lines = (json.dumps({"key": n % 3, "n": n}) for n in numbers)
        (base_dir / "data" / f"{name}.json").write_text("\n".join(lines))
    broker = FolderBroker(spark, str(base_dir))
    replayer = replay.Replay(
        broker, rate_limit, str(base_dir / "quarantine"), MIDNIGHT_MS
    )
    replayer.send_dataset(
        str(base_dir / "data"), replay.Route("topic", ("key",)), **timing
    )
    return broker


def test_repeated_replays_preserve_line_order_with_sequential_ids(
    spark, tmp_path, many_partitions
):
    for clock in (None, FakeClock()):
        broker = replay_numbers(spark, tmp_path, replay.RateLimit(200, 1), clock=clock)
    files = sorted(list_data_files(broker.path("topic")))
    records = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert [row["record_id"] for row in records] == list(range(600))
    assert [json.loads(row["payload"])["n"] for row in records] == list(range(300)) * 2
    assert files == sorted(files, key=lambda file: file.stat().st_mtime_ns)


@pytest.mark.parametrize("delay, linger_seconds", [(99, 0), (0, 99)])
def test_due_bursts_are_published_in_one_batch(spark, tmp_path, delay, linger_seconds):
    timing = {"clock": FakeClock(delay=delay), "linger_seconds": linger_seconds}
    broker = replay_numbers(spark, tmp_path, replay.RateLimit(1, 1), **timing)
    assert [batch.end_id for batch in broker.publications("topic")] == [
        1,
        101,
        201,
        300,
    ]


def test_reading_one_day_of_topic_prunes_other_files(spark, tmp_path):
    broker = replay_numbers(spark, tmp_path, replay.RateLimit(100, 86_400), clock=None)
    second_day = broker.read("topic", days=[MIDNIGHT_MS // DAY + 1])
    assert (
        count_files_scanned(broker.read("topic")),
        count_files_scanned(second_day),
    ) == (3, 1)
    assert collect_sorted_rows(second_day.select("record_id")) == [
        (n,) for n in range(100, 200)
    ]
