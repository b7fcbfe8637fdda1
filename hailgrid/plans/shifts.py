"""Estimate the minimum fleet size by chaining consecutive trips into vehicle shifts."""

from pyspark.sql import DataFrame

from hailgrid.functions.clock import MINUTE
from hailgrid.functions.trips import DROPOFF, PICKUP, is_usable
from hailgrid.operators.chaining import LinkConstraints, link_stops, add_chain_heads
from hailgrid.plans.trips import deduplicate_trips
from hailgrid.workspace import materialize

# A vehicle waits at most 15 minutes and drives to its next pickup at 18 km/h.
SHIFT_LINK_CONSTRAINTS = LinkConstraints(
    longest_wait_ms=15 * MINUTE, metres_per_second=5
)


def build_shift_plan(
    trips: DataFrame,
    constraints: LinkConstraints = SHIFT_LINK_CONSTRAINTS,
    task_limit: int = 20_000,
) -> DataFrame:
    """Return each usable trip with its predecessor and `shift_id`, the shift's first trip id.

    Resent records are deduplicated. No shift can be appended to another, and the number of shifts
    is close to the minimum.
    """
    endpoints = ("pickup_epoch", *PICKUP), ("dropoff_epoch", *DROPOFF)
    usable = materialize(
        deduplicate_trips(trips.filter(is_usable()), *endpoints[0], *endpoints[1]),
        "usable",
    )
    start, end = (", ".join(columns) for columns in endpoints)
    stops = usable.selectExpr(
        "record_id AS id",
        f"stack(2, true, {start}, false, {end}) AS (is_start, time, latitude, longitude)",
    )
    links = link_stops(stops, constraints, task_limit)
    successors = add_chain_heads(links).withColumnRenamed("id", "record_id")
    return usable.join(successors, "record_id", "left").selectExpr(
        "record_id",
        "previous AS previous_record_id",
        "nvl(head, record_id) AS shift_id",
    )
