"""Find the nearest recently seen free driver for each booking request, across cell boundaries.

Pings are bucketed by cell and 5-second slot. Each request searches its own and adjacent cells, in
its own and the previous slot. If all of those buckets are small, the request is compared with
every ping in them. For hot keys that would cost O(requests * pings), so the nearest ping comes
from a grid search and the driver count from a running sum.

The brute-force search joins both sides by *block*: a patch of cells over a span of slots. A
request's search range usually covers one or two blocks, and each ping belongs to exactly one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import MICROS_PER_MS, SECOND, bucket_number
from hailgrid.functions.geo import (
    point_to_cell_id,
    is_same_or_adjacent_cell,
    distance_m,
    is_valid_position,
    cell_to_patch,
    coordinate_columns,
    round_to_metres,
)
from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.operators.spatial import (
    find_nearest_points,
    explode_neighbours,
    explode_nearest_neighbour_per_patch,
)
from hailgrid.plans.supply import filter_free_pings
from hailgrid.session import shuffle_partitions
from hailgrid.workspace import materialize

# How long a ping remains a candidate. This is also the slot length.
PING_TTL_US = 5 * SECOND * MICROS_PER_MS

_SLOT_KEY = ["cell", "slot"]
# A longer span would replicate fewer requests, but compare each with more out-of-range pings.
_SLOTS_PER_SPAN = 6


def find_nearest_drivers(
    bookings: DataFrame, pings: DataFrame, skew_threshold: int = 128
) -> DataFrame:
    """Return the nearest candidate ping and the nearby driver count for each booking record.

    Records without a valid position are dropped. A (cell, slot) key with more than `skew_threshold`
    pings is a hot key. The threshold affects only the execution strategy, not the result.
    """
    requests = _assign_cell_and_slot(
        bookings.filter(is_valid_position()), "record_id AS booking_record_id"
    )
    free_pings = materialize(
        _assign_cell_and_slot(filter_free_pings(pings), "record_id", "driver_id"),
        "sightings",
    )
    hot_keys = (
        free_pings.groupBy(*_SLOT_KEY)
        .count()
        .filter(F.col("count") > skew_threshold)
        .drop("count")
    )
    hot_keys = materialize(hot_keys, "crowds")
    if hot_keys.isEmpty():
        return _search_brute_force(requests, free_pings)
    skewed_request_keys = materialize(
        _replicate_pings(hot_keys).select(*_SLOT_KEY).distinct(), "near-crowds"
    )
    requests = materialize(requests, "requests")
    # Brute-force requests never search a hot key, and excluding hot keys bounds the block size.
    unskewed_pings = free_pings.join(hot_keys, _SLOT_KEY, "left_anti")
    unskewed_result = _search_brute_force(
        requests.join(skewed_request_keys, _SLOT_KEY, "left_anti"), unskewed_pings
    )
    return unskewed_result.union(
        _search_skewed_slots(
            requests.join(skewed_request_keys, _SLOT_KEY, "left_semi"), free_pings
        )
    )


def _assign_cell_and_slot(events: DataFrame, *select_exprs: str) -> DataFrame:
    return events.selectExpr(
        *select_exprs, "record_us AS time", "latitude", "longitude"
    ).withColumns(
        {
            "cell": point_to_cell_id("latitude", "longitude"),
            "slot": bucket_number("time", PING_TTL_US),
        }
    )


def _rekey_to_neighbour_slots(neighbours: DataFrame, direction: int) -> DataFrame:
    """Rekey rows to their `neighbour` cell, in their own slot (`age` 0) and the adjacent one (1)."""
    return (
        neighbours.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "cell": F.col("neighbour"),
                "slot": F.col("slot") + direction * F.col("age"),
            }
        )
        .drop("neighbour")
    )


def _replicate_requests(requests: DataFrame) -> DataFrame:
    return _rekey_to_neighbour_slots(explode_neighbours(requests, "cell"), direction=-1)


def _replicate_pings(pings: DataFrame) -> DataFrame:
    return _rekey_to_neighbour_slots(explode_neighbours(pings, "cell"), direction=1)


def _replicate_per_block(requests: DataFrame) -> DataFrame:
    """Replicate each request to every (`patch`, `span`) block in its search range.

    `is_own` flags the one copy in the request's own block.
    """
    neighbours = explode_nearest_neighbour_per_patch(
        requests.withColumnRenamed("cell", "home"), "home"
    )
    return (
        _rekey_to_neighbour_slots(neighbours, direction=-1)
        .filter(f"age = 0 OR (slot + 1) % {_SLOTS_PER_SPAN} = 0")
        .withColumns(
            {
                "patch": cell_to_patch("cell")[0],
                "span": bucket_number("slot", _SLOTS_PER_SPAN),
                "is_own": F.expr("cell = home AND age = 0"),
            }
        )
    )


def _search_brute_force(requests: DataFrame, pings: DataFrame) -> DataFrame:
    # Derive a ping's block from its cell and time to avoid shuffling extra columns.
    ping_slot = bucket_number("ping.time", PING_TTL_US)
    is_candidate = (
        (F.col("request.span") == bucket_number(ping_slot, _SLOTS_PER_SPAN))
        & (F.col("request.patch") == cell_to_patch("ping.cell")[0])
        & F.expr(f"request.time - ping.time BETWEEN 0 AND {PING_TTL_US}")
        & is_same_or_adjacent_cell("request.home", "ping.cell")
    )
    distance = round_to_metres(
        distance_m(*coordinate_columns("request"), *coordinate_columns("ping"))
    )
    candidate = F.struct("distance_m", "record_id", "driver_id")
    return (
        _replicate_per_block(requests)
        .alias("request")
        .join(pings.alias("ping"), is_candidate, "left")
        .filter("is_own OR driver_id IS NOT NULL")
        .withColumn("distance_m", distance)
        # These requests have few candidates, so the distinct count needs no prior shuffle by driver.
        .repartition("booking_record_id")
        .groupBy("booking_record_id")
        .agg(
            F.min(F.when(F.col("record_id").isNotNull(), candidate)).alias("best"),
            F.count_distinct("driver_id").alias("nearby_drivers"),
        )
        .transform(_select_result_columns)
    )


def _search_skewed_slots(requests: DataFrame, pings: DataFrame) -> DataFrame:
    dedup_keys = [*_SLOT_KEY, "time", "latitude", "longitude"]
    # Set the partition count explicitly: rows fan out to many cells, so size understates the work.
    num_partitions = shuffle_partitions(requests.sparkSession)
    # Deduplicate both sides, since resent and repeated records produce the same search results.
    probes = requests.groupBy(*dedup_keys).agg(
        F.min("booking_record_id").alias("probe")
    )
    probes = materialize(probes.repartition(num_partitions, "probe"), "questions")
    probe_keys = probes.select(*_SLOT_KEY).distinct()
    candidates = materialize(
        pings.groupBy(*dedup_keys, "driver_id")
        .agg(F.min("record_id").alias("record_id"))
        .join(_replicate_requests(probe_keys), _SLOT_KEY, "left_semi")
        .repartition(num_partitions, "record_id"),
        "answers",
    )
    probe_results = _count_nearby_drivers(probes, candidates, probe_keys).join(
        _find_closest_pings(probes, candidates), "probe", "left"
    )
    return requests.join(probe_results, dedup_keys).transform(_select_result_columns)


def _find_closest_pings(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest candidate ping for each probe as `best`.

    A ping in the request's own slot is eligible if it is not later than the request. A ping in the
    previous slot is eligible if it has not expired. Negating the timestamps reduces the second
    condition to the first.
    """
    replicated_probes = _replicate_requests(probes).withColumn(
        "time", F.expr("IF(age = 0, time, -time)")
    )
    points = candidates.withColumn("age", F.explode(F.lit([0, 1]))).withColumns(
        {
            "time": F.expr(f"IF(age = 0, time, -(time + {PING_TTL_US}))"),
            "point": F.struct("record_id", "driver_id"),
        }
    )
    nearest_points = find_nearest_points(replicated_probes, points, [*_SLOT_KEY, "age"])
    return nearest_points.select(
        "probe", F.struct("distance_m", "point.*").alias("best")
    )


def _count_nearby_drivers(
    probes: DataFrame, candidates: DataFrame, probe_keys: DataFrame
) -> DataFrame:
    """Add a `nearby_drivers` count to each probe.

    For a given cell and slot, a driver counts as nearby from the start of the slot until their last
    ping in the previous slot expires, and again from their first ping in the current slot.
    """
    presence = (
        _replicate_pings(candidates.select(*_SLOT_KEY, "driver_id", "time"))
        .join(probe_keys, _SLOT_KEY, "left_semi")
        .groupBy(*_SLOT_KEY, "driver_id")
        .agg(
            F.expr(f"max(IF(age = 1, time + {PING_TTL_US} + 1, NULL)) AS gone"),
            F.expr("min(IF(age = 0, time, NULL)) AS back"),
        )
    )
    deltas = (
        presence.selectExpr(
            *_SLOT_KEY,
            f"stack(3, nvl2(gone, slot * {PING_TTL_US}, NULL), 1, gone, -1,"
            " nvl2(back, greatest(back, gone), NULL), 1) AS (time, change)",
        )
        .filter(F.col("time").isNotNull())
        .groupBy(*_SLOT_KEY, "time")
        .agg(F.sum("change").alias("change"))
    )
    # Deltas have a null `probe`, so they sort before probes with the same timestamp.
    timeline = probes.unionByName(deltas, allowMissingColumns=True)
    running_counts = ordered_scan(
        timeline, _SLOT_KEY, ["time", "probe"], nearby_drivers=sum_before("change")
    )
    return running_counts.filter(F.col("probe").isNotNull())


def _select_result_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "booking_record_id",
        "best.record_id AS ping_record_id",
        "best.driver_id",
        "best.distance_m",
        "nearby_drivers",
    )
