"""FIFO matching with a maximum wait time, for queues of any length.

Requests are indexed by queue and time. A server can take those in `[expired, arrived)`, where
`expired` is the number of requests that timed out before it arrived. If `x` is the first request
not served or skipped by earlier servers, the server advances it to
`min(max(x, expired) + 1, arrived)`. After subtracting the number of servers so far, this clamps `x`
to a range, and a composition of clamps is also a clamp. Blocks of servers can therefore be computed
independently and then composed as a parallel prefix scan, so no task needs a whole queue.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.workspace import materialize

# Tie-break order for events with the same timestamp; makes both wait bounds inclusive.
_REACHES_BACK, _REQUEST, _SERVES = range(3)


def match_fifo(
    requests: DataFrame,
    servers: DataFrame,
    keys: Sequence[str],
    max_wait: int,
    block_size: int = 100_000,
) -> DataFrame:
    """Return each request with its matched `server` and `server_time`, or nulls if unmatched.

    Both tables have the `keys` of their queue and a `time`, and are identified by `request` and
    `server`. With both ordered by time and then id, each server takes the first unserved request
    made between 0 and `max_wait` before it, inclusive.
    """
    request_events = requests.selectExpr(
        *keys, "time", "request", f"{_REQUEST} AS event", "1 AS asks"
    )
    server_events = servers.selectExpr(
        *keys,
        "server",
        f"""stack(2, try_subtract(time, {max_wait}), {_REACHES_BACK}, 0, time, {_SERVES}, 1)
            AS (time, event, serves)""",
    )
    timeline = request_events.unionByName(server_events, allowMissingColumns=True)
    order = [*keys, "time", "event", "request", "server"]
    indexed_events = ordered_scan(
        timeline, [], order, place=sum_before("asks"), step=sum_before("serves")
    )
    indexed_events = materialize(indexed_events, "queue-events")
    server_bounds = indexed_events.filter(F.col("event") != _REQUEST).groupBy("server")
    server_bounds = server_bounds.agg(
        F.max("step").alias("step"),
        F.max("time").alias("server_time"),
        F.min("place").alias("expired"),
        F.max("place").alias("arrived"),
    )
    ranges = server_bounds.selectExpr(
        "*", "least(expired, arrived - 1) - step AS low", "arrived - 1 - step AS high"
    )
    # An unmatched server can point at an already served request, so keep the earliest server.
    assignments = (
        _compose_prefix_clamps(ranges, block_size)
        .withColumn("place", F.col("low") + F.col("step"))
        .filter("place >= expired")
        .groupBy("place")
        .agg(
            *(F.min_by(name, "step").alias(name) for name in ("server", "server_time"))
        )
    )
    indexed_requests = indexed_events.filter(F.col("event") == _REQUEST).select(
        *keys, "time", "request", "place"
    )
    return indexed_requests.join(assignments, "place", "left").drop("place")


def _compose_prefix_clamps(ranges: DataFrame, block_size: int) -> DataFrame:
    """Replace each row's `low` and `high` with the composed clamp of steps 0 through its `step`."""

    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("step")
        bounds = np.array([block["low"], block["high"]])
        stride = 1
        while stride < len(block):
            bounds[:, stride:] = np.clip(bounds[:, :-stride], *bounds[:, stride:])
            stride *= 2
        columns = dict(zip(block.column_names, block.columns))
        return pa.table(columns | {"low": bounds[0], "high": bounds[1]})

    blocks = ranges.withColumn("block", F.expr(f"step DIV {block_size}"))
    within_block = materialize(
        blocks.groupBy("block").applyInArrow(scan_block, blocks.schema), "clamps"
    )
    if within_block.filter("block > 0").isEmpty():
        return within_block.drop("block")
    block_clamps = within_block.filter(F.col("step") % block_size == block_size - 1)
    block_clamps = _compose_prefix_clamps(
        block_clamps.selectExpr("block AS step", "low", "high"), block_size
    )
    preceding_clamps = block_clamps.selectExpr(
        "step + 1 AS block", "low AS low_before", "high AS high_before"
    )
    bounds = {
        bound: F.expr(f"least(greatest(coalesce({bound}_before, {bound}), low), high)")
        for bound in ("low", "high")
    }
    return (
        within_block.join(preceding_clamps, "block", "left")
        .withColumns(bounds)
        .select(*ranges.columns)
    )
