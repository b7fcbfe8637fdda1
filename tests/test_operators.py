"""Tests for generic operators against plain Python, with keys spanning multiple partitions."""

import random
from collections import Counter, defaultdict
from unittest.mock import DEFAULT, Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailgrid.operators import matching, spatial
from hailgrid.operators.asof import asof_join
from hailgrid.operators.graph import find_components_in_single_task, shortest_paths
from hailgrid.operators.intervals import merge_spans
from hailgrid.operators.matching import match_closest_first
from hailgrid.operators.ordered import (
    last_before,
    max_before,
    ordered_scan,
    sum_before,
    sum_per_key,
)
from hailgrid.operators.percentiles import exact_percentiles
from hailgrid.operators.spatial import find_nearest_points
from tests.brute_force import closest_first, haversine_metres
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

MEMBER_SCHEMA = "team int, is_seeker boolean, id string, latitude double, longitude double, units int"
LOCATION_SCHEMA_TEMPLATE = (
    "key int, {} int, latitude double, longitude double, time int"
)


@pytest.fixture
def draw():
    return random.Random(11)


def sample_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(20)}"])


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_ordered_scan_propagates_aggregates_across_partitions(spark, draw):
    # Values are sparse, so some partitions are all null and must carry earlier state forward.
    rows = [
        (sample_skewed_key(draw), n, draw.randrange(99) if n % 97 == 5 else None)
        for n in range(600)
    ]
    expected = set()
    for key, group in group_rows(rows).items():
        values = [value for _, value in group if value is not None]
        for index, (n, value) in enumerate(group):
            preceding = [v for _, v in group[:index] if v is not None]
            last = (preceding or [None])[-1]
            total = sum(values) if values else None
            expected.add(
                (
                    key,
                    n,
                    value,
                    sum(preceding),
                    max(preceding, default=None),
                    last,
                    total,
                )
            )
    scanned_df = ordered_scan(
        spark.createDataFrame(rows, "key string, n int, value bigint"),
        ["key"],
        ["n"],
        running=sum_before("value"),
        greatest=max_before("value"),
        last=last_before("value"),
        total=sum_per_key("value"),
    )
    assert sorted(collect_sorted_rows(scanned_df), key=str) == sorted(expected, key=str)


def test_ordered_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(8000).selectExpr("'hot' AS key", "0 AS time", "id", "1 AS one")
    ranked_df = ordered_scan(df, ["key"], ["time", "id"], rank=sum_before("one"))
    partition_sizes = (
        ranked_df.filter("rank = id").groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in partition_sizes) == 8000
    assert max(size for _, size in partition_sizes) < 2000


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_selects_closest_fact_within_tolerance(spark, draw, forward):
    probes = [
        (sample_skewed_key(draw), draw.choice([None, *range(200)]), n)
        for n in range(300)
    ]
    facts = [(sample_skewed_key(draw), draw.randrange(0, 200, 8), n) for n in range(60)]
    sign = -1 if forward else 1

    def find_closest_fact(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, n) for k, t, n in facts if k == key and 0 <= sign * (time - t) <= 5
        ]
        return (min if forward else max)(candidates, default=None)

    schema = "key string, time bigint, id bigint"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (probes, facts))
    joined = asof_join(*input_dfs, ["key"], tolerance=5, forward=forward).collect()
    expected = [(n, find_closest_fact(key, time)) for key, time, n in probes]
    assert sorted((row.id, row.fact) for row in joined) == expected


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_percentiles_match_numpy(spark, draw, method):
    rows = [
        (sample_skewed_key(draw), draw.choice([7.0, draw.random() * 20]))
        for _ in range(700)
    ]
    fractions = {"least": 0.0, "median": 0.5, "high": 0.85, "most": 1.0}
    df = spark.createDataFrame([*rows, ("hot", None)], "key string, value double")
    percentiles_df = exact_percentiles(
        df, ["key"], "value", fractions, interpolate=method == "linear"
    )
    probabilities = list(fractions.values())
    assert {key: stats for key, *stats in percentiles_df.collect()} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, probabilities, method=method)]
        )
        for key, values in group_rows(rows).items()
    }


def test_merge_spans_merges_across_block_boundaries(spark, draw):
    spans = [("unbroken", t, t + 2, 1) for t in range(-40, 200, 5)]
    spans += [("broken", t, t + draw.randrange(4), 1) for t in range(-40, 900, 5)]
    expected = []
    for key, start, end, _ in sorted(spans):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 3:
            expected[-1] = (key, expected[-1][1], end, expected[-1][3] + 1)
        else:
            expected.append((key, start, end, 1))
    spans_df = spark.createDataFrame(
        spans, "key string, span_start int, span_end int, spans int"
    )
    merged_df = merge_spans(
        spans_df, ["key"], max_gap=3, block_width=31, totals={"spans": F.sum}
    )
    assert collect_sorted_rows(merged_df) == expected


def sample_clustered_point(rng):
    """Sample around a fixed centre with a spread of about one cell, a few metres, or zero."""
    spread = rng.choice([5e-3, 5e-3, 5e-5, 0])
    return 45.002 + rng.uniform(-spread, spread), -33.745 + rng.uniform(-spread, spread)


def sample_points_in_square(
    rng, count: int, corner: tuple[float, float], degrees: float
) -> list[tuple]:
    return [
        tuple(coord + rng.random() * degrees for coord in corner) for _ in range(count)
    ]


def assert_finds_nearest(
    spark, probes: list[tuple], points: list[tuple], leaf_size: int
) -> None:
    expected = []
    for key, probe_id, *location, time in probes:
        candidates = [
            (haversine_metres(location, p), n)
            for k, n, *p, t in points
            if k == key and t <= time
        ]
        if candidates:
            expected.append((probe_id, *min(candidates)))
    nearest_df = find_nearest_points(
        spark.createDataFrame(probes, LOCATION_SCHEMA_TEMPLATE.format("probe")),
        spark.createDataFrame(points, LOCATION_SCHEMA_TEMPLATE.format("point")),
        ["key"],
        leaf_size,
    )
    assert collect_sorted_rows(nearest_df) == expected


def test_nearest_points_match_brute_force(spark, draw):
    points = [
        (n % 2, n, *sample_clustered_point(draw), draw.randrange(3, 99))
        for n in range(800)
    ]
    probes = [
        (n % 3, n, *sample_clustered_point(draw), draw.randrange(99))
        for n in range(150)
    ]
    assert_finds_nearest(
        spark, [*probes, (0, 150, -45.0, 146.0, 99)], points, leaf_size=4
    )


def test_nearest_point_comparisons_scale_near_linearly_in_dense_cluster(
    spark, draw, monkeypatch
):
    def make_cluster(size: int) -> list[tuple]:
        """Build points where lower ids become available later, defeating pruning by a cell's minimum id."""
        locations = sample_points_in_square(draw, size, (45.002, -33.745), degrees=1e-5)
        return [(0, n, *location, size - n) for n, location in enumerate(locations)]

    def track_row_count(func):
        def wrapper(*args):
            comparisons[-1] += (df := func(*args)).count()
            return df

        return wrapper

    comparisons = []
    for name in ("_visits", "_compare"):
        monkeypatch.setattr(spatial, name, track_row_count(getattr(spatial, name)))
    for size in (600, 1200):
        comparisons.append(0)
        assert_finds_nearest(
            spark, make_cluster(size), make_cluster(size), leaf_size=32
        )
    assert comparisons[1] < min(2.6 * comparisons[0], 1200 * 1200 / 20)


def assert_matches_closest_first(
    spark, groups: list[tuple[dict, dict]], task_limit: int
) -> None:
    """Assert that matching agrees with brute force, even when seekers and partners share ids."""
    members, expected = [], []
    for group_id, (seekers, partners) in enumerate(groups):
        members += [
            (group_id, True, member_id, *location, 1)
            for member_id, location in seekers.items()
        ]
        members += [
            (group_id, False, member_id, *location, 1)
            for member_id, location in partners.items()
        ]
        expected += [
            (group_id, s, *match)
            for s, match in closest_first(seekers, partners).items()
        ]
    matched_df = match_closest_first(
        spark.createDataFrame(members, MEMBER_SCHEMA), ["team"], task_limit
    )
    assert collect_sorted_rows(matched_df.drop("units")) == sorted(expected)


@pytest.fixture
def one_pass(monkeypatch) -> Mock:
    spy = Mock(wraps=matching._certain_pairs)
    monkeypatch.setattr(matching, "_certain_pairs", spy)
    return spy


def sample_lattice_point(rng):
    """Sample a point from a coarse lattice to produce many distance ties."""
    return 45 + rng.randrange(25) / 1e4, -33.75 + rng.randrange(25) / 1e4


@pytest.mark.parametrize("task_limit", [1000, 70])
def test_matching_agrees_with_brute_force(spark, draw, task_limit):
    sizes = [
        (1, 0),
        (0, 1),
        (1, 1),
        (5, 1),
        (5, 2),
        (2, 5),
        (60, 50),
        (80, 0),
        (0, 80),
        (1, 80),
    ]
    groups = [
        [{f"m{n}": sample_lattice_point(draw) for n in range(size)} for size in pair]
        for pair in sizes
    ]
    assert_matches_closest_first(spark, groups, task_limit)


@pytest.mark.parametrize("task_limit", [1000, 40])
def test_multi_unit_matching_equals_matching_individual_units(spark, draw, task_limit):
    members = [
        (
            0,
            is_seeker,
            f"m{n}",
            *sample_lattice_point(draw),
            draw.randrange(1, 5 + is_seeker),
        )
        for is_seeker in (True, False)
        for n in range(30)
    ]
    exploded_sides = (
        {(m[2], unit): m[3:5] for m in members if m[1] == side for unit in range(m[5])}
        for side in (True, False)
    )
    expected = Counter(
        (seeker[0], partner and partner[0], distance_m)
        for seeker, (partner, distance_m) in closest_first(*exploded_sides).items()
    )
    matched_df = match_closest_first(
        spark.createDataFrame(members, MEMBER_SCHEMA), ["team"], task_limit
    )
    actual = [
        ((row.id, row.partner, row.distance_m), row.units)
        for row in matched_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected.items(), key=str)


def test_matching_colocated_or_separated_clusters_takes_few_passes(
    spark, draw, one_pass
):
    def make_members(
        num_colocated: int,
        hotspot: tuple[float, float],
        num_scattered: int,
        min_lat: float = 45,
    ) -> dict:
        scattered = sample_points_in_square(
            draw, num_scattered, (min_lat, -33.7), degrees=1e-3
        )
        locations = draw.sample(
            [hotspot] * num_colocated + scattered, num_colocated + num_scattered
        )
        return {f"m{n}": location for n, location in enumerate(locations)}

    taxi_stand = (45.0005, -33.6995)
    car_park = (45.0006, -33.6995)
    groups = [
        (make_members(300, taxi_stand, 0), make_members(240, taxi_stand, 0)),
        (make_members(300, taxi_stand, 8), make_members(240, car_park, 8)),
        (make_members(300, taxi_stand, 8), make_members(0, taxi_stand, 300)),
        (make_members(0, taxi_stand, 240), make_members(300, taxi_stand, 8)),
        (
            make_members(0, taxi_stand, 300),
            make_members(0, taxi_stand, 300, min_lat=45.003),
        ),
    ]
    # Each pass matches about half the members on the frontier. The last 240 fit in a single task.
    one_pass.side_effect = [DEFAULT] * 4 + [AssertionError("a fifth pass")]
    assert_matches_closest_first(spark, groups, task_limit=240)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    chain = [(f"n{n:02}", f"n{n + 1:02}", 1) for n in range(20)]
    extra_edges = [
        ("n00", "n02", 2),
        ("n00", "n20", 21),
        ("n05", "n05", 0),
        ("away", "n00", 1),
    ]
    edges_df = spark.createDataFrame(
        chain + extra_edges, "source string, target string, weight bigint"
    )
    paths_df = shortest_paths(
        edges_df, spark.createDataFrame([("n00",)], "node string")
    )
    assert collect_sorted_rows(paths_df) == [
        (f"n{n:02}", n, n if n < 2 else n - 1) for n in range(21)
    ]


def test_connected_components_are_labelled_by_minimum_node_id(spark, draw):
    nodes = [f"n{n:03}" for n in range(300)]
    draw.shuffle(nodes)
    chains = [nodes[:200], nodes[200:299]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (nodes[299],) * 2
    ]
    components_df = find_components_in_single_task(
        spark.createDataFrame(edges, "source string, target string")
    )
    expected = [
        (node, min(chain)) for chain in (*chains, nodes[299:]) for node in chain
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)
