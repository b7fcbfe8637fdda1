"""Surge metrics: distinct requests versus distinct drivers per cell, from booking-driver pairs.

Spark counts distinct values by first shuffling on the grouping key and the value together, so a
hot cell is distributed across all tasks without salting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, HOUR, MINUTE, SECOND, bucket_end, bucket_start
from hailgrid.functions.geo import (
    CELLS_PER_PATCH,
    patch_to_cell,
    geohash_to_cell_id,
    is_geohash,
    cell_to_patch,
)
from hailgrid.operators.intervals import assign_time_blocks, merge_spans
from hailgrid.operators.spatial import explode_neighbours
from hailgrid.plans.weather import normalise_condition, with_hourly_weather

BUCKET_MS = 10 * SECOND
SMOOTHING_WINDOW_MS = MINUTE
NEIGHBOURHOOD_BUCKET_MS = 15 * MINUTE


def reporting_ts(time: Column | str = "record_ts") -> Column:
    """Return the exclusive end of the 10-second bucket containing `time`."""
    return bucket_end(time, BUCKET_MS).alias("reporting_ts")


def demand_and_supply_aggregates(small_groups: bool = False) -> list[Column]:
    """Return `num_requests` and `num_drivers` as exact counts of distinct non-null ids.

    Two distinct counts trigger a shuffle even if the data is already partitioned by group.
    `small_groups` avoids it by collecting each group's ids in memory, so avoid it for hot cells.
    """

    def count_ids(column: str) -> Column:
        return (
            F.size(F.collect_set(column)).cast("long")
            if small_groups
            else F.count_distinct(column)
        )

    return [
        count_ids("booking_id").alias("num_requests"),
        count_ids("driver_id").alias("num_drivers"),
    ]


def explode_pair_ids(pairs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Split each pair into a row with only its `booking_id` and one with only its `driver_id`."""
    stack_expr = (
        "stack(2, booking_id, NULL, NULL, driver_id) AS (booking_id, driver_id)"
    )
    return pairs.select(*extra_columns, F.expr(stack_expr))


def counts(pairs: DataFrame) -> DataFrame:
    """Count requests and drivers per 10-second bucket and cell, keeping null cells as a group."""
    return pairs.groupBy(reporting_ts(), "geohash").agg(*demand_and_supply_aggregates())


def cell_counts(pairs: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Count requests and drivers per non-null cell and time bucket (10 seconds by default)."""
    bucket = reporting_ts() if bucket is None else bucket
    pairs_with_cell = pairs.filter(F.col("geohash").isNotNull())
    return pairs_with_cell.groupBy(bucket, "geohash").agg(
        *demand_and_supply_aggregates()
    )


def compute_surge_ratios(pairs: DataFrame) -> DataFrame:
    """Compute each cell's requests per driver, per bucket and over a trailing one-minute window."""
    lookback_ms = SMOOTHING_WINDOW_MS - BUCKET_MS
    window = (
        Window.partitionBy("geohash", "block")
        .orderBy("reporting_ts")
        .rangeBetween(-lookback_ms, 0)
    )
    smoothed = F.try_divide(
        F.sum("num_requests").over(window), F.sum("num_drivers").over(window)
    )
    return (
        assign_time_blocks(cell_counts(pairs), "reporting_ts", HOUR, lookback_ms)
        .withColumn("ratio", F.try_divide("num_requests", "num_drivers"))
        .withColumn("smoothed_ratio", smoothed)
        .filter("is_own")
        .drop("block", "is_own")
    )


def top_cells(pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` cells per hour, ranked by shortage (requests minus drivers)."""
    rank_window = Window.partitionBy("hour_ts").orderBy(
        F.desc("shortage"), F.desc("num_requests"), "geohash"
    )
    return (
        cell_counts(pairs, bucket_start("record_ts", HOUR).alias("hour_ts"))
        .withColumn("shortage", F.col("num_requests") - F.col("num_drivers"))
        .withColumn("cell_rank", F.row_number().over(rank_window))
        .filter(F.col("cell_rank") <= top_n)
        .select(
            "hour_ts", "cell_rank", "geohash", "num_requests", "num_drivers", "shortage"
        )
    )


def find_surge_episodes(pairs: DataFrame) -> DataFrame:
    """Find runs of consecutive buckets in which a cell has more requests than drivers."""
    shortages = (
        cell_counts(pairs)
        .filter("num_requests > num_drivers")
        .selectExpr(
            "geohash",
            f"reporting_ts - {BUCKET_MS} AS span_start",
            "reporting_ts AS span_end",
            "1 AS buckets",
            "num_requests - num_drivers AS peak_shortage",
            "num_requests - num_drivers AS total_shortage",
        )
    )
    aggregates = {"buckets": F.sum, "peak_shortage": F.max, "total_shortage": F.sum}
    episodes = merge_spans(
        shortages, ["geohash"], max_gap=0, block_width=DAY, totals=aggregates
    )
    return episodes.withColumnsRenamed({"span_start": "start_ts", "span_end": "end_ts"})


def neighbourhood_counts(pairs: DataFrame) -> DataFrame:
    """Count requests and drivers per 15 minutes for each cell and for its 3x3 neighbourhood.

    Each id is reduced to one row per patch of cells, with a bitmask of the neighbourhoods it
    belongs to. Ids with the same bitmasks are pre-aggregated, so only counts are exploded to cells.
    """
    pairs_with_cell = pairs.filter(is_geohash("geohash")).withColumns(
        {
            "start_ts": bucket_start("record_ts", NEIGHBOURHOOD_BUCKET_MS),
            "cell": geohash_to_cell_id("geohash"),
        }
    )
    # Treat the geohash as a third kind of id, so the cells in each neighbourhood are counted too.
    members = pairs_with_cell.selectExpr(
        "start_ts",
        "cell",
        "stack(3, 0, geohash, 1, booking_id, 2, driver_id) AS (kind, id)",
    ).filter(F.col("id").isNotNull())
    neighbours = explode_neighbours(members, "cell").select(
        "*", *cell_to_patch("neighbour")
    )
    bitmasks = neighbours.groupBy("start_ts", "patch", "kind", "id").agg(
        F.expr("bit_or(shiftleft(1L, place)) AS near"),
        F.expr("bit_or(shiftleft(bigint(cell = neighbour), place)) AS own"),
    )
    is_cell, is_request, is_driver = (F.col("kind") == kind for kind in range(3))
    is_own_cell = F.expr("getbit(own, place) = 1")
    cell_geohash = F.when(is_cell, F.col("id")).alias("name")

    def count_ids(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("ids"))))

    return (
        bitmasks.groupBy("start_ts", "patch", "kind", cell_geohash, "near", "own")
        .agg(F.count("*").alias("ids"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(CELLS_PER_PATCH - 1)))
        )
        .filter("getbit(near, place) = 1")
        .groupBy("start_ts", patch_to_cell("patch", "place").alias("neighbour"))
        .agg(
            F.max(F.when(is_own_cell, F.col("name"))).alias("geohash"),
            count_ids(is_request & is_own_cell).alias("num_requests"),
            count_ids(is_driver & is_own_cell).alias("num_drivers"),
            count_ids(is_request).alias("area_requests"),
            count_ids(is_driver).alias("area_drivers"),
            count_ids(is_cell).cast("int").alias("area_cells"),
        )
        .filter(F.col("geohash").isNotNull())
        .drop("neighbour")
    )


def shortage_by_condition(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the shortage frequency and request-to-driver ratio per weather condition."""
    hourly_counts = (
        cell_counts(pairs)
        .groupBy(bucket_start(F.col("reporting_ts") - BUCKET_MS, HOUR).alias("hour_ts"))
        .agg(
            F.count("*").alias("surge_rows"),
            F.count_if(F.col("num_requests") > F.col("num_drivers")).alias(
                "short_rows"
            ),
            F.sum("num_requests").alias("requests"),
            F.sum("num_drivers").alias("drivers"),
        )
    )
    return (
        with_hourly_weather(hourly_counts, "hour_ts", readings, "condition")
        .groupBy(normalise_condition().alias("condition"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("surge_rows").alias("surge_rows"),
            (F.sum("short_rows") / F.sum("surge_rows")).alias("short_share"),
            F.try_divide(F.sum("requests"), F.sum("drivers")).alias("ratio"),
        )
    )
