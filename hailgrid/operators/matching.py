"""Greedy closest-first bipartite matching of geolocated members within groups.

Repeatedly pairing the closest two unmatched members is equivalent to repeatedly pairing mutual
nearest neighbours, which avoids enumerating all pairs. A group within the size limit is matched
this way in one task. A larger group is reduced iteratively; each pass finalises two kinds of pairs:

- All mutual nearest neighbours. These are common where the two sides overlap spatially.
- Pairs among the top candidates: as many members nearest to the other side as fit in one task.
  These are common where the sides form separate clusters, or where all distances tie.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    haversine_sql,
    coordinate_columns,
    round_to_metres,
)
from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.operators.spatial import find_nearest_points
from hailgrid.workspace import materialize


def match_closest_first(
    members: DataFrame, keys: Sequence[str], task_limit: int = 50_000
) -> DataFrame:
    """Return each seeker's matches as the `keys`, its `id`, `partner`, `units` and `distance_m`.

    `members` has the non-null `keys`, `is_seeker`, an `id` that is unique per group and side,
    `latitude`, `longitude`, and the positive number of `units` requested or offered. Pairs are
    formed by ascending distance in whole metres, then by seeker id, then by partner id, and each
    is allocated as many units as both members have left. A seeker's unmatched units get a row with
    a null partner. No task processes more than `task_limit` members of a group.
    """
    results = []
    while True:
        members = materialize(members, "unmatched")
        oversized = _find_oversized_groups(members, keys, task_limit)
        if oversized.isEmpty():
            results.append(_match_in_tasks(members, keys))
            return reduce(DataFrame.unionByName, results)
        oversized = materialize(oversized, "crowded-groups")
        results.append(
            _match_in_tasks(members.join(oversized, keys, "left_anti"), keys)
        )
        one_sided = members.join(oversized.filter("NOT two_sided"), keys, "left_semi")
        results.append(_build_unmatched_rows(one_sided, keys))
        members = materialize(
            members.join(oversized.filter("two_sided"), keys, "left_semi"), "crowds"
        )
        pairs = materialize(_certain_pairs(members, keys, task_limit), "pairs")
        results.append(pairs)
        members = _subtract_matched_units(members, pairs, keys)


def _find_oversized_groups(
    members: DataFrame, keys: Sequence[str], task_limit: int
) -> DataFrame:
    two_sided = F.min("is_seeker") != F.max("is_seeker")
    sizes = members.groupBy(*keys).agg(
        F.count("*").alias("size"), two_sided.alias("two_sided")
    )
    return sizes.filter(F.col("size") > task_limit)


def _build_unmatched_rows(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    unmatched_exprs = ("id", "NULL AS partner", "units", "bigint(NULL) AS distance_m")
    return members.filter("is_seeker").selectExpr(*keys, *unmatched_exprs)


def _subtract_matched_units(
    members: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    member_keys = [*keys, "is_seeker", "id"]
    pair_members = pairs.selectExpr(
        *keys, "units", "stack(2, true, id, false, partner) AS (is_seeker, id)"
    )
    matched_units = pair_members.groupBy(*member_keys).agg(F.sum("units").alias("used"))
    return (
        members.join(matched_units, member_keys, "left")
        .withColumn("units", F.col("units") - F.zeroifnull("used"))
        .filter("units > 0")
        .drop("used")
    )


def _certain_pairs(
    members: DataFrame, keys: Sequence[str], task_limit: int
) -> DataFrame:
    """Return a subset of the final pairs, with at least one for every two-sided group."""
    choices = members.join(
        _find_nearest_counterparts(members, members, keys), [*keys, "is_seeker", "id"]
    )
    choices = materialize(choices, "choices")
    top_pairs = _match_top_candidates(choices, keys, task_limit // 2)
    return _find_mutual_nearest_pairs(choices, keys).unionByName(top_pairs).distinct()


def _find_nearest_counterparts(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find each query member's nearest opposite-side candidate, as `chosen` and `distance_m`."""
    probes = queries.withColumns(
        {
            "probe": F.struct(*keys, "is_seeker", "id"),
            "side": ~F.col("is_seeker"),
            "time": F.lit(0),
        }
    )
    points = candidates.selectExpr("*", "id AS point", "is_seeker AS side", "0 AS time")
    nearest = find_nearest_points(probes, points, [*keys, "side"])
    return nearest.selectExpr("probe.*", "point AS chosen", "distance_m")


def _find_mutual_nearest_pairs(choices: DataFrame, keys: Sequence[str]) -> DataFrame:
    pair_exprs = (
        "IF(is_seeker, id, chosen) AS id",
        "IF(is_seeker, chosen, id) AS partner",
    )
    min_aggs = (F.min(name).alias(name) for name in ("units", "distance_m"))
    return (
        choices.groupBy(*keys, *map(F.expr, pair_exprs))
        .agg(*min_aggs, F.count("*").alias("choosers"))
        .filter(F.col("choosers") == 2)
        .drop("choosers")
    )


def _match_top_candidates(
    choices: DataFrame, keys: Sequence[str], side_limit: int
) -> DataFrame:
    """Match each side's top `side_limit` members, ranked by distance to the other side, then id.

    Each resulting pair is mutually nearest once the preceding pairs are removed. This only holds
    until the first pair in which a member has a better match outside the top candidates, so that
    pair and all later ones are discarded.
    """
    side_keys = [*keys, "is_seeker"]
    with_counter = choices.withColumn("one", F.lit(1))
    ranked = ordered_scan(
        with_counter, side_keys, ["distance_m", "id"], rank=sum_before("one")
    )
    ranked = materialize(ranked, "ranked")
    is_top_candidate = F.col("rank") < side_limit
    top_candidates = ranked.filter(is_top_candidate)
    remaining = ranked.filter(~is_top_candidate)
    pairs = materialize(
        _match_in_tasks(top_candidates, keys).filter("partner IS NOT NULL"),
        "front-pairs",
    )
    match_order = F.struct("distance_m", "id", "partner")
    pair_members = pairs.select(
        *keys,
        match_order.alias("turn"),
        F.expr(
            "stack(2, true, id, partner, false, partner, id) AS (is_seeker, member, taken)"
        ),
    )
    cutoffs = (
        pair_members.withColumnRenamed("member", "id")
        .join(
            _find_nearest_counterparts(top_candidates, remaining, keys),
            [*side_keys, "id"],
        )
        .filter("struct(distance_m, chosen) < struct(turn.distance_m, taken AS chosen)")
        .groupBy(*keys)
        .agg(F.min("turn").alias("first_spoiled"))
    )
    is_final = F.col("first_spoiled").isNull() | (match_order < F.col("first_spoiled"))
    return pairs.join(cutoffs, keys, "left").filter(is_final).drop("first_spoiled")


def _match_in_tasks(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match each group within a single task.

    Most groups can form at most one pair; these stay in the JVM and skip the Python UDF.
    """
    member = F.struct("id", "latitude", "longitude", "units")
    is_seeker = F.col("is_seeker")
    groups = members.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(is_seeker, member))).alias("seekers"),
        F.sort_array(F.collect_list(F.when(~is_seeker, member))).alias("partners"),
        F.expr(
            "least(sum(IF(is_seeker, units, 0)), sum(IF(is_seeker, 0, units))) AS dealt"
        ),
    )
    sql_matches = groups.filter("dealt <= 1").withColumn("deals", _single_match_expr())
    udf_matches = groups.filter("dealt > 1").withColumn(
        "deals", _make_matching_udf()("seekers", "partners")
    )
    matches = sql_matches.union(udf_matches).selectExpr(
        *keys,
        """inline(transform(deals, deal -> named_struct('seeker', seekers[deal.seeker],
            'partner', get(partners, deal.partner), 'units', deal.units)))""",
    )
    distance = round_to_metres(
        distance_m(*coordinate_columns("seeker"), *coordinate_columns("partner"))
    )
    return matches.filter("units > 0").select(
        *keys,
        "seeker.id",
        F.expr("partner.id AS partner"),
        "units",
        distance.alias("distance_m"),
    )


def _single_match_expr() -> Column:
    """Build the SQL equivalent of `_make_matching_udf` for groups with at most one unit on a side."""
    distance = haversine_sql(*coordinate_columns("s"), *coordinate_columns("p"))
    return F.expr(f"""transform(
        array(array_min(flatten(transform(seekers, (s, i) -> transform(partners, (p, j) ->
            named_struct('metres', floor({distance} + 0.5), 'seeker', i, 'partner', j)))))),
        closest -> flatten(transform(seekers, (s, i) -> array(
            named_struct('seeker', i, 'partner', closest.partner,
                         'units', bigint(i <=> closest.seeker)),
            named_struct('seeker', i, 'partner', -1,
                         'units', s.units - bigint(i <=> closest.seeker))))))[0]""")


def _make_matching_udf() -> Callable[..., Column]:
    """Build a UDF that matches a group's seekers to its partners by index; -1 means unmatched.

    The helpers are nested so they are pickled by value and executors don't need this package.
    """
    diameter = 2 * EARTH_RADIUS_M
    match_type = pa.struct(
        {"seeker": pa.int32(), "partner": pa.int32(), "units": pa.int64()}
    )

    def to_unit_vectors(side: pa.StructArray) -> np.ndarray:
        lat, lon = (np.radians(side.field(axis)) for axis in ("latitude", "longitude"))
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def find_nearest_index(vectors: np.ndarray, origin: np.ndarray) -> int:
        """Return the index of the vector nearest to `origin` in whole metres; the lowest on ties."""
        offsets = vectors - origin[:, None]
        squared_chords = np.einsum("ij,ij->j", offsets, offsets)
        min_squared_chord = float(squared_chords.min())
        metres = math.floor(
            diameter * math.asin(min(math.sqrt(min_squared_chord) / 2, 1)) + 0.5
        )
        tie_threshold = (2 * math.sin((metres + 0.5) / diameter)) ** 2
        return int((squared_chords <= max(tie_threshold, min_squared_chord)).argmax())

    def match_group(*sides: pa.StructArray) -> list[tuple[int, int, int]]:
        vectors = [to_unit_vectors(side) for side in sides]
        units = [side.field("units").to_pylist() for side in sides]
        matches = []
        remaining_units = min(map(sum, units))
        next_seeker = 0
        # Follow a nearest-neighbour chain from a seeker until two members are mutually nearest.
        # The rest of the chain stays valid after these two are removed.
        chain: list[int] = []
        while remaining_units:
            while not units[0][next_seeker]:
                next_seeker += 1
            chain = chain or [next_seeker]
            other_side = len(chain) % 2
            nearest = find_nearest_index(
                vectors[other_side], vectors[1 - other_side][:, chain[-1]]
            )
            if nearest not in chain[-2:-1]:
                chain.append(nearest)
                continue
            last, previous = chain.pop(), chain.pop()
            pair = (last, previous) if other_side else (previous, last)
            matched_units = min(units[0][pair[0]], units[1][pair[1]])
            matches.append((*pair, matched_units))
            remaining_units -= matched_units
            for side, member in enumerate(pair):
                units[side][member] -= matched_units
                if not units[side][member]:
                    vectors[side][:, member] = np.inf
        return matches + [
            (seeker, -1, unmet) for seeker, unmet in enumerate(units[0]) if unmet
        ]

    def match_groups(seekers: pa.Array, partners: pa.Array) -> pa.Array:
        matches = [match_group(s.values, p.values) for s, p in zip(seekers, partners)]
        return pa.array(matches, pa.list_(match_type))

    return F.arrow_udf(
        match_groups, "array<struct<seeker: int, partner: int, units: bigint>>"
    )
