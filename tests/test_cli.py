"""End-to-end CLI tests, from CSV input to output tables."""

import pytest

from hailgrid import cli
from hailgrid.plans import loads
from hailgrid.plans.index import CongestionIndex
from hailgrid.sources.brokers import FolderBroker
from hailgrid.streaming.analysis import Analysis
from tests.building import make_booking, make_ping, make_record, trip, write_rows
from tests.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_csv_to_congestion_end_to_end(spark, csv_files, tmp_path, capsys):
    topics_arg = f"--topics={tmp_path}/topics"
    replay_args = [
        "trip_topic",
        "100",
        "2",
        "pickup_epoch",
        f"--quarantine={tmp_path}/bad",
    ]
    cli.main(["generate", *csv_files, f"{tmp_path}/datasets"])
    cli.main(
        ["replay", f"{tmp_path}/datasets/trips", *replay_args, "--no-wait", topics_arg]
    )
    cli.main(["analyse", f"{tmp_path}/analysis", "--catch-up", topics_arg])
    cli.main(["backfill", csv_files[0], f"{tmp_path}/backfill", "--day=2024-03-25"])
    cli.main(
        [
            "query",
            "congestion_totals",
            f"{tmp_path}/topics",
            f"--output={tmp_path}/totals",
        ]
    )
    cli.main(["list"])
    stream_result = Analysis(spark, f"{tmp_path}/analysis").jobs["congestion"].result()
    batch_results = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("backfill", "totals")
    )
    for df in (stream_result, *batch_results):
        distances = df.groupBy("dropoff_geohash").sum("total_distance")
        assert collect_sorted_rows(distances) == [("g20000", 300.0)]
    assert "surge_ratio: " in capsys.readouterr().out


def test_selected_streaming_jobs_run_together(spark, csv_files, tmp_path, capsys):
    records = {
        "booking_topic": [make_record(1, 1, make_booking("B1"))],
        "ping_topic": [make_record(1, 0, make_ping("D1"))],
        "trip_topic": [make_record(n, 0, trip(minutes=24)) for n in (1, 2)],
    }
    for topic, rows in records.items():
        write_rows(tmp_path / "topics" / f"{topic}.parquet", topic, rows)
    jobs = ["surge-feed", "congestion-alerts"]
    command = [
        "stream",
        f"{tmp_path}/out",
        *jobs,
        "--catch-up",
        f"--topics={tmp_path}/topics",
    ]
    with pytest.raises(SystemExit, match="--history"):
        cli.main(command)
    cli.main([*command, f"--history={csv_files[0]}"])
    feed = FolderBroker(spark, f"{tmp_path}/topics").read("surge_topic")
    message = '{"BOOKING_GEOHASH":"g20000","BOOKING_ID":"B1","DRIVER_ID":"D1"}'
    assert collect_sorted_rows(feed.select("record_key", "payload")) == [
        ("g20000", message)
    ]
    assert "|g20000|2|2.5|10.0|" in capsys.readouterr().out.replace(" ", "")


def test_rejects_missing_topics_directory(tmp_path):
    with pytest.raises(SystemExit, match="there is no folder"):
        cli.main(
            ["analyse", f"{tmp_path}/out", "--catch-up", f"--topics={tmp_path}/nowhere"]
        )


def test_load_rejects_incomplete_day(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["load", "latest-surge", str(tmp_path), f"{tmp_path}/table", "9999-01-01"]
        )
    assert "9999-01-01 is not over yet" in capsys.readouterr().err


def test_load_is_idempotent_and_limited_to_requested_days(spark, tmp_path):
    records = [make_record(day, 0, trip(), arrival=day * 86_400) for day in range(3)]
    write_rows(tmp_path / "trip_topic.parquet", "trip_topic", records)
    for days in (["2024-03-25"], ["2024-03-25", "2024-03-27"]):
        cli.main(
            ["load", "hourly-congestion", str(tmp_path), f"{tmp_path}/table", *days]
        )
    table = loads.hourly_congestion_table(spark, f"{tmp_path}/table").read()
    assert collect_sorted_rows(table.select("trips", "loads")) == [(2, 2)]


def test_index_is_loaded_by_day_and_compacted(spark, tmp_path):
    records = [make_record(day, 0, trip(), arrival=day * 86_400) for day in range(3)]
    write_rows(tmp_path / "trip_topic.parquet", "trip_topic", records)
    index_path = f"{tmp_path}/index"
    cli.main(
        [
            "load",
            "congestion-index",
            str(tmp_path),
            index_path,
            "2024-03-25",
            "2024-03-26",
        ]
    )
    cli.main(["compact", index_path, "2024-03-25"])
    index_df = (
        CongestionIndex(spark, index_path)
        .read()
        .select("bucket_seconds", "partial_rows")
    )
    assert collect_sorted_rows(index_df) == [(3600, 2)]


def test_finish_option_closes_windows_and_reports_late_trips(spark, tmp_path):
    write_rows(
        tmp_path / "trip_topic.parquet", "trip_topic", [make_record(1, 0, trip())]
    )
    cli.main(
        [
            "stream",
            f"{tmp_path}/out",
            "final-congestion",
            "--finish",
            f"--topics={tmp_path}",
        ]
    )
    report = spark.read.parquet(f"{tmp_path}/out/final-congestion/late-report")
    assert collect_sorted_rows(report) == [(1, 1, 0)]


def test_keep_option_retains_tables_written_by_query(spark, awkward_data, tmp_path):
    keep_arg = f"--keep={tmp_path}/kept"
    cli.main(["query", "trip_payload_decode", awkward_data, keep_arg])
    malformed_df = spark.read.parquet(f"{tmp_path}/kept/table").filter("malformed")
    assert (
        malformed_df.count()
        == spark.read.parquet(f"{tmp_path}/kept/quarantine").count()
        > 0
    )
    for name, error in [
        ("cell_dashboard", "is not empty"),
        ("surge_ratio", "writes no tables"),
    ]:
        with pytest.raises(SystemExit, match=error):
            cli.main(["query", name, awkward_data, keep_arg])
