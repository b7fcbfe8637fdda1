"""Match ride requests to trips to identify fulfilled and unfulfilled bookings.

Trip records have no booking ID, so the link is inferred: each trip is matched to the oldest
waiting request in its pickup cell (FIFO).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.geo import coordinates_in_range
from hailgrid.functions.trips import PICKUP, is_valid
from hailgrid.operators.queues import match_fifo
from hailgrid.plans import supply
from hailgrid.plans.trips import deduplicate_trips


def match_bookings_to_trips(
    bookings: DataFrame, trips: DataFrame, block_size: int = 100_000
) -> DataFrame:
    """Return each booking's first request with a valid position, its matched trip and wait time.

    In pickup order, each valid trip is matched to the oldest unmatched request from the preceding
    ten minutes. The trip and wait time are null for unmatched bookings. `block_size` is the number
    of trips that a task processes at once.
    """
    first_request = F.min(
        F.struct("record_us", "record_id", "record_ts", "geohash")
    ).alias("first")
    requests = (
        supply.requests(bookings)
        .groupBy(F.col("booking_id").alias("request"))
        .agg(first_request)
        .selectExpr("request", "first.record_ts AS time", "first.geohash")
    )
    pickups = deduplicate_trips(
        trips.filter(is_valid() & coordinates_in_range(*PICKUP)),
        "pickup_epoch",
        "pickup_geohash",
    ).toDF("server", "time", "geohash")
    matches = match_fifo(requests, pickups, ["geohash"], supply.MAX_WAIT_MS, block_size)
    return matches.selectExpr(
        "request AS booking_id",
        "time AS request_ts",
        "geohash",
        "server AS trip_record_id",
        "server_time - time AS wait_ms",
    )
