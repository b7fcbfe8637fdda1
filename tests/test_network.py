"""Tests for graph reports and approximate aggregates against exact reference results."""

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailgrid.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    merged_sketch,
)
from hailgrid.operators.communities import find_communities
from hailgrid.operators.graph import page_rank
from hailgrid.queries import fleet, network
from tests.building import MIDNIGHT_MS, make_record, trip, write_data
from tests.comparing import collect_sorted_rows, select_rows

ROUTES_SQL = """
    SELECT pickup_geohash, dropoff_geohash, count(*) FROM live_trips
    WHERE is_valid AND pickup_geohash IS NOT NULL AND dropoff_geohash IS NOT NULL GROUP BY ALL"""
EDGE_SCHEMA = "source string, target string, weight bigint"


def build_weight_matrix(edges) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[bisect_left(nodes, source), bisect_left(nodes, target)] += weight
    return nodes, weights


def solve_stationary_distribution(weights: np.ndarray) -> np.ndarray:
    damped_transitions = (
        0.85 * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    )
    visits = np.linalg.solve(
        np.eye(len(weights)) - damped_transitions.T, np.ones(len(weights))
    )
    return visits / visits.sum()


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    nodes, weights = build_weight_matrix(select_rows(ROUTES_SQL, data_dir))
    ranks = collect_sorted_rows(network.cell_flow_rank(spark, data_dir))
    assert [row[:3] for row in ranks] == list(
        zip(nodes, weights.sum(axis=1), weights.sum(axis=0))
    )
    np.testing.assert_allclose(
        [row[3] for row in ranks], solve_stationary_distribution(weights), rtol=1e-7
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_cycles(spark):
    edges = [
        (pair[0], pair[1], 1) for pair in ("ab", "ba", "cc", "dc", "da", "de", "fd")
    ]
    nodes, weights = build_weight_matrix(edges)
    scores = dict(page_rank(spark.createDataFrame(edges, EDGE_SCHEMA)).collect())
    assert scores == pytest.approx(
        dict(zip(nodes, solve_stationary_distribution(weights))), abs=1e-8
    )


def test_travel_times_match_dijkstra(spark, data_dir):
    durations = defaultdict(lambda: defaultdict(list))
    query = """SELECT pickup_geohash, dropoff_geohash, duration_ms FROM exported_trips
        WHERE is_usable"""
    for source, target, duration in select_rows(query, data_dir):
        durations[source][target].append(duration)
    hub = min(
        durations, key=lambda cell: (-sum(map(len, durations[cell].values())), cell)
    )
    settled, queue = {}, [(0, 0, hub)]
    while queue:
        travel_time, hops, cell = heapq.heappop(queue)
        if cell not in settled:
            settled[cell] = (cell, travel_time, hops)
            for target, edge_durations in durations[cell].items():
                median = sorted(edge_durations)[(len(edge_durations) - 1) // 2]
                heapq.heappush(queue, (travel_time + median, hops + 1, target))
    assert collect_sorted_rows(network.travel_time_from_hub(spark, data_dir)) == sorted(
        settled.values()
    )


def test_zone_modularity_meets_geohash_baseline_and_is_near_local_optimum(
    spark, data_dir
):
    nodes, weights = build_weight_matrix(
        [e for e in select_rows(ROUTES_SQL, data_dir) if e[0] != e[1]]
    )
    adjacency = weights + weights.T
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def one_hot_encode(labels) -> np.ndarray:
        return np.equal.outer(labels, np.unique(labels)).astype(float)

    def modularity(labels) -> float:
        return np.trace(
            one_hot_encode(labels).T @ modularity_matrix @ one_hot_encode(labels)
        )

    cells, trip_ends, zones = zip(
        *collect_sorted_rows(network.mobility_zones(spark, data_dir))
    )
    assert (list(cells), list(trip_ends)) == (nodes, list(degrees))
    assert all(zone == cells[zones.index(zone)] for zone in zones)
    assert all(
        modularity(zones) >= modularity([c[:n] for c in cells]) - 1e-12 for n in (4, 5)
    )
    membership = one_hot_encode(zones)
    assert 2 * np.triu(membership.T @ modularity_matrix @ membership, 1).max() <= 0.01
    zone_gains = (
        2 * (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    )
    current_zone_gains = (zone_gains * membership).sum(axis=1)
    assert (zone_gains.max(axis=1) - current_zone_gains).max() <= 0.01


def test_find_communities_recovers_planted_partition(spark):
    groups = [[f"{letter}{n}" for n in range(5)] for letter in "abc"]
    edges = [(a, b, 3) for group in groups for a in group for b in group if a < b]
    edges += [("a1", "b1", 1), ("b2", "c2", 1)]
    communities_df = find_communities(
        spark.createDataFrame(edges, EDGE_SCHEMA), [F.col("node")]
    )
    assert collect_sorted_rows(communities_df.select("node", "community")) == [
        (n, g[0]) for g in groups for n in g
    ]


def test_find_communities_merges_many_low_weight_communities(spark):
    """Merging the two halves of each group improves modularity, but no single-node move does."""
    group_edges = [("a0", "a1", 3), ("b0", "b1", 3), ("a0", "b0", 1), ("a1", "b1", 1)]
    edges = [
        (f"{n:04}{a}", f"{n:04}{b}", weight)
        for n in range(1500)
        for a, b, weight in group_edges
    ]
    communities_df = find_communities(
        spark.createDataFrame(edges, EDGE_SCHEMA), [F.left("node", F.lit(5))]
    )
    assert all(row.community == f"{row.node[:4]}a0" for row in communities_df.collect())


def test_rebalancing_moves_cars_diagonally_across_geohash_boundaries(spark, tmp_path):
    diagonal_trip = trip(pickup=(44.9999, -33.7501), dropoff=(45.0001, -33.7499))
    data_dir = write_data(
        tmp_path, trip_topic=[make_record(n, 0, diagonal_trip) for n in range(10)]
    )
    moves_df = network.fleet_rebalancing_moves(spark, data_dir)
    assert collect_sorted_rows(moves_df) == [
        (MIDNIGHT_MS, "g20000", "epzzzz", 10, 1058)
    ]


def test_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = "SELECT pickup_geohash, list(duration_ms) FROM live_trips WHERE is_valid GROUP BY 1"
    durations = {cell: sorted(values) for cell, values in select_rows(query, data_dir)}
    rows = network.trip_duration_quantiles_approx(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        cell: len(v) for cell, v in durations.items()
    }
    for cell, num_trips, *quantiles in rows:
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations[cell], value) + 1
            max_rank = bisect_right(durations[cell], value)
            tolerance = 0.005 * num_trips + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * num_trips <= max_rank + tolerance
            )


def test_rolling_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        WITH seen AS (
            SELECT geohash, record_day, driver_id FROM live_pings
            WHERE placed AND driver_id IS NOT NULL)
        SELECT d.geohash, d.record_day, count(*) FILTER (s.record_day = d.record_day),
            count(DISTINCT driver_id) FILTER (s.record_day = d.record_day),
            count(DISTINCT driver_id)
        FROM (SELECT DISTINCT geohash, record_day FROM seen) d
        JOIN seen s ON s.geohash = d.geohash AND d.record_day - s.record_day BETWEEN 0 AND 6
        GROUP BY ALL"""
    reach_df = fleet.driver_reach_rolling_approx(spark, data_dir)
    assert collect_sorted_rows(reach_df) == sorted(select_rows(exact_sql, data_dir))


def test_large_sketches_are_bounded_accurate_and_ignore_duplicates(spark):
    def compute_sketch_stats(copies: int):
        ids_df = spark.range(200_000 * copies).selectExpr(
            "id % 7 AS day", "string(id % 200000) AS id"
        )
        daily_df = ids_df.groupBy("day").agg(distinct_sketch("id").alias("sketch"))
        merged_df = daily_df.agg(merged_sketch("sketch").alias("sketch"))
        return merged_df.select(
            estimate_distinct_count("sketch"), F.length("sketch")
        ).first()

    estimate, size_bytes = compute_sketch_stats(copies=1)
    assert estimate == pytest.approx(200_000, rel=0.05) and size_bytes < 70_000
    assert compute_sketch_stats(copies=3)[0] == estimate
