"""Spatial operators: exploding rows to adjacent cells, and exact nearest-neighbour search."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.geo import (
    CELL_PRECISION,
    EARTH_RADIUS_M,
    distance_m,
    cell_to_patch,
    coordinate_columns,
    offset_cell,
    round_to_metres,
)
from hailgrid.operators.ordered import min_before, ordered_scan
from hailgrid.session import shuffle_partitions
from hailgrid.workspace import materialize

# Squares per axis at each grid level over a key's points. The finest splits a cell to micrometres.
_GRID_SIZES = [4**level for level in range(1, 16)]
# Pads a square's radius to cover rounding error.
_RADIUS_MARGIN = 1.001


def explode_neighbours(
    rows: DataFrame,
    cell: str,
    precision: int = CELL_PRECISION,
    east: Sequence[int] = (-1, 0, 1),
    north: Sequence[int] = (-1, 0, 1),
) -> DataFrame:
    """Emit each row once for its own cell number and once per adjacent cell, as `neighbour`.

    `east` and `north` are the cell offsets along each axis.
    """
    offsets = ", ".join(
        f"named_struct('_east', {x}, '_north', {y})" for x in east for y in north
    )
    return (
        rows.selectExpr("*", f"inline(array({offsets}))")
        .select(
            *rows.columns,
            offset_cell(cell, "_east", "_north", precision).alias("neighbour"),
        )
        .filter(F.col("neighbour").isNotNull())
    )


def explode_nearest_neighbour_per_patch(rows: DataFrame, cell: str) -> DataFrame:
    """Explode rows like `explode_neighbours`, keeping only the nearest `neighbour` per patch."""
    is_same_cell = F.col("neighbour") == F.col("_from")
    crosses_patch = cell_to_patch("neighbour")[0] != cell_to_patch("_from")[0]
    rows = rows.withColumn("neighbour", F.col(cell))
    for fixed_axis in ({"east": [0]}, {"north": [0]}):
        neighbours = explode_neighbours(
            rows.withColumnRenamed("neighbour", "_from"), "_from", **fixed_axis
        )
        rows = neighbours.filter(is_same_cell | crosses_patch).drop("_from")
    return rows


def find_nearest_points(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], leaf_size: int = 32
) -> DataFrame:
    """Return the nearest eligible point for each probe, as `probe`, `point` and `distance_m`.

    Both tables have the `keys`, `latitude`, `longitude` and `time`, and are identified by `probe`
    and `point`. A point is eligible for a probe row if their keys are equal and the point's time is
    not after the probe's. A probe may have several rows, to search several keys. Distances are
    whole metres, and ties go to the smallest `point`. Probes with no eligible point are omitted.

    This is a branch-and-bound search over successively finer grids. A square's lower bound is its
    minimum distance paired with its smallest eligible `point`, so a probe only descends into
    squares whose bound beats its best candidate so far. Squares with up to `leaf_size` points are
    searched exhaustively.
    """
    grid_points = materialize(
        _normalise_points(points, keys), "search-points"
    ).withColumn("parent", F.lit(0))
    probe_columns = [*keys, "probe", "latitude", "longitude", "time"]
    active_probes = probes.select(
        *probe_columns, F.lit(0).alias("parent"), F.lit(None).alias("best")
    )
    candidate_dfs = []
    for size in _GRID_SIZES:
        square = F.expr(f"floor(north * {size}) * {size + 1} + floor(east * {size})")
        grid_points = grid_points.withColumn("square", square)
        is_leaf = (F.col("points") <= leaf_size) | F.lit(size == _GRID_SIZES[-1])
        can_improve = _candidate_lower_bound() < F.col("best")
        # When distances tie and ids decide, an ineligible point must not prevent pruning.
        needs_tiebreak = ~is_leaf & F.expr(
            "least_m = best.distance_m AND smallest.time > time"
        )
        visits = _prune_visits(_visits(active_probes, grid_points, keys))
        tiebreak_count, pending_count = visits.agg(
            *map(F.count_if, (needs_tiebreak, can_improve & ~is_leaf))
        ).first()
        if tiebreak_count:
            resolved = _resolve_smallest_eligible_point(
                visits.filter(needs_tiebreak), grid_points, keys
            )
            visits = _prune_visits(visits.filter(~needs_tiebreak).unionByName(resolved))
        candidate_dfs += [
            visits,
            _compare(visits.filter(can_improve & is_leaf), grid_points, keys),
        ]
        if not pending_count:
            break
        pending_visits = visits.filter(can_improve & ~is_leaf)
        active_probes = pending_visits.selectExpr(
            *probe_columns, "square AS parent", "best"
        )
        grid_points = grid_points.withColumn("parent", F.col("square"))
    candidates = reduce(
        DataFrame.union, (df.select("probe", "best") for df in candidate_dfs)
    )
    return (
        candidates.groupBy("probe")
        .agg(F.min("best").alias("best"))
        .select("probe", "best.*")
    )


def _normalise_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each point as a `spot` struct, with `north` and `east` scaled to [0, 1] per key.

    No grid can separate points with identical coordinates. Those that also share a time are
    deduplicated to the smallest `point`, as only that one can be selected.
    """
    spans = (F.max(axis) - F.min(axis) for axis in ("latitude", "longitude"))
    bounding_boxes = points.groupBy(*keys).agg(
        F.min("latitude").alias("south"),
        F.min("longitude").alias("west"),
        F.greatest(*spans).alias("span"),
    )
    grouped_points = points.groupBy(*keys, "latitude", "longitude", "time")
    return (
        grouped_points.agg(F.min("point").alias("point"))
        .join(materialize(bounding_boxes, "search-boxes"), list(keys))
        .selectExpr(
            *keys,
            "struct(point, latitude, longitude, time) AS spot",
            "zeroifnull(try_divide(latitude - south, span)) AS north",
            "zeroifnull(try_divide(longitude - west, span)) AS east",
        )
    )


def _candidate_struct(point_column: str) -> Column:
    distance = distance_m("latitude", "longitude", *coordinate_columns(point_column))
    return F.struct(
        round_to_metres(distance).alias("distance_m"), F.col(f"{point_column}.point")
    )


def _candidate_lower_bound() -> Column:
    """Return the lower bound on (`distance_m`, `point`) for any candidate in a visited square."""
    return F.struct(F.col("least_m").alias("distance_m"), F.col("smallest.point"))


def _visits(
    active_probes: DataFrame, grid_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe to the child squares of its `parent` that contain an eligible point."""

    def midpoint(axis: str) -> Column:
        return (F.min(axis) + F.max(axis)) / 2

    def half_span(axis: str) -> Column:
        return F.radians(F.max(axis) - F.min(axis)) / 2

    latitude, longitude = coordinate_columns("spot")
    max_longitude_scale = F.cos(
        F.radians(F.greatest(F.min(latitude), -F.max(latitude), F.lit(0)))
    )
    radius = EARTH_RADIUS_M * F.hypot(
        half_span(latitude), half_span(longitude) * max_longitude_scale
    )
    squares = grid_points.groupBy(*keys, "parent", "square").agg(
        F.count("*").alias("points"),
        F.min("spot").alias("smallest"),
        F.min_by("spot", "spot.time").alias("earliest"),
        midpoint(latitude).alias("middle_latitude"),
        midpoint(longitude).alias("middle_longitude"),
        (radius * _RADIUS_MARGIN).alias("radius"),
    )
    distance_to_centre = distance_m(
        "latitude", "longitude", "middle_latitude", "middle_longitude"
    )
    # Repartition explicitly: the join fans out each probe, so input size understates the work.
    return (
        active_probes.repartition(shuffle_partitions(grid_points.sparkSession), "probe")
        .join(squares, [*keys, "parent"])
        .filter("earliest.time <= time")
        .withColumn(
            "least_m",
            round_to_metres(F.greatest(distance_to_centre - F.col("radius"), F.lit(0))),
        )
        .drop("parent", "middle_latitude", "middle_longitude", "radius")
    )


def _prune_visits(visits: DataFrame) -> DataFrame:
    """Update `best` from one eligible point per square, then prune and materialize the visits.

    A visit is kept if its lower bound equals or improves on `best`.
    """
    with_candidate = visits.withColumn(
        "tried", F.expr("IF(smallest.time <= time, smallest, earliest)")
    )
    best = F.min(F.least("best", _candidate_struct("tried"))).over(
        Window.partitionBy("probe")
    )
    with_best = with_candidate.withColumn("best", best).drop("tried")
    return materialize(
        with_best.filter(_candidate_lower_bound() <= F.col("best")), "search-squares"
    )


def _resolve_smallest_eligible_point(
    visits: DataFrame, grid_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each visit's `smallest` point with the smallest one eligible for its probe."""
    square_keys = [*keys, "square"]
    visited_points = grid_points.join(visits, square_keys, "left_semi").select(
        *square_keys, "spot", "spot.time"
    )
    # Points have a null probe, so they sort before visits with the same timestamp.
    timeline = visits.unionByName(visited_points, allowMissingColumns=True)
    scanned = ordered_scan(
        timeline, square_keys, ["time", "probe", "spot"], open=min_before("spot")
    )
    resolved = scanned.filter("spot IS NULL").withColumn("smallest", F.col("open"))
    return resolved.select(*visits.columns)


def _compare(
    leaves: DataFrame, grid_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    candidates = leaves.join(grid_points, [*keys, "square"]).filter("spot.time <= time")
    return candidates.filter(_candidate_struct("spot") < F.col("best")).select(
        "probe", _candidate_struct("spot").alias("best")
    )
