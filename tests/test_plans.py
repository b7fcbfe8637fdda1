"""Tests for physical plan properties that matter at scale and for intermediate data storage."""

import re
import threading
from types import SimpleNamespace

import pytest

from hailgrid.queries import all_queries
from hailgrid.session import create_isolated_session, run_concurrently
from hailgrid.workspace import materialize, get_shared_root

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, topics, shuffles",
    [
        ("trips_valid_cells", 1, 0),
        ("activity_event_union", 3, 0),
        ("keyed_driver_sample", 1, 0),
        ("congestion_totals", 1, 1),
        ("surge_counts", 1, 2),
        ("supply_demand_balance", 2, 2),
        ("congestion_geohash_rollup", 1, 2),
        ("cell_net_flow", 1, 2),
    ],
)
def test_each_payload_is_parsed_once_in_the_jvm(plan_of, name, topics, shuffles):
    plan = plan_of(name)
    suspect_reparse_count = plan.count("from_json(StructField(_suspect")
    assert (
        plan.count("from_json(") - suspect_reparse_count
        == plan.count("FileScan")
        == topics
    )
    assert suspect_reparse_count == topics
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_scans_prune_unused_columns(plan_of):
    expected_read_schema = "ReadSchema: struct<record_time:timestamp,payload:string>"
    assert expected_read_schema in plan_of("congestion_totals")
    assert not re.search("fare_amount|remarks", plan_of("congestion_week_profile"))


@pytest.mark.parametrize("name", ["top_surge_cells", "topic_silences"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(name))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_actions_run_concurrently_and_finish_before_failure_is_raised(spark):
    start_barrier = threading.Barrier(2, timeout=60)
    counts = []

    def fail():
        start_barrier.wait()
        raise InterruptedError

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(3).count())

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, count_rows)
    assert counts == [3]


def test_isolated_session_inherits_config_without_leaking_overrides(
    spark, many_partitions
):
    partitions_key = "spark.sql.shuffle.partitions"
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    session = create_isolated_session(spark, {partitions_key: "3"})
    assert (session.conf.get(partitions_key), session.conf.get(coalesce_key)) == (
        "3",
        "false",
    )
    assert spark.conf.get(partitions_key) == "8"


@pytest.mark.parametrize(
    "name", ["travel_time_from_hub", "congestion_watermarked", "surge_stream"]
)
def test_jobs_do_not_modify_caller_session_config(
    spark, awkward_data, monkeypatch, name
):
    for method_name in ("set", "unset"):
        monkeypatch.setattr(
            spark.conf, method_name, lambda key, *_: pytest.fail(f"changed {key}")
        )
    assert QUERIES[name](spark, awkward_data).sparkSession is spark
