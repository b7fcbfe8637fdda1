"""Trip validation rules and the aggregate metrics used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MINUTE
from hailgrid.functions.geo import (
    METRES_PER_MILE,
    distance_m,
    has_gps_fix,
    coordinates_in_range,
    is_valid_position,
)

PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")
ROUTE = ("pickup_geohash", "dropoff_geohash")

MAX_USABLE_DURATION_MS = 3 * HOUR
MAX_USABLE_DISTANCE_MILES = 100


def has_duration() -> Column:
    return F.col("dropoff_epoch") > F.col("pickup_epoch")


def is_valid() -> Column:
    """Check that the trip has a positive duration and a GPS fix at both pickup and dropoff."""
    return has_duration() & has_gps_fix(*PICKUP) & has_gps_fix(*DROPOFF)


def has_both_cells() -> Column:
    return coordinates_in_range(*PICKUP) & coordinates_in_range(*DROPOFF)


def is_usable() -> Column:
    """Check that the trip is plausible enough for speed calculations; stricter than `is_valid`."""
    within_limits = F.expr(
        f"duration_ms > 0 AND duration_ms <= {MAX_USABLE_DURATION_MS}"
        f" AND trip_distance > 0 AND trip_distance <= {MAX_USABLE_DISTANCE_MILES}"
    )
    return within_limits & is_valid_position(*PICKUP) & is_valid_position(*DROPOFF)


def trip_minutes() -> Column:
    return F.col("duration_ms") / MINUTE


def trip_speed_mph() -> Column:
    return F.col("trip_distance") / (F.col("duration_ms") / HOUR)


def straight_line_miles() -> Column:
    return distance_m(*PICKUP, *DROPOFF) / METRES_PER_MILE


def total_hours() -> Column:
    """Sum trip durations in hours.

    Uses doubles because faulty meters report durations of decades, which can overflow an integer
    sum.
    """
    return F.expr(f"sum(double(dropoff_epoch) - pickup_epoch) / {HOUR}")


def traffic_totals() -> list[Column]:
    """Return the `total_distance` (miles) and `total_duration` (hours) aggregates."""
    return [
        F.sum("trip_distance").alias("total_distance"),
        total_hours().alias("total_duration"),
    ]


def traffic_speed_mph() -> Column:
    """Return the duration-weighted average speed: total distance divided by total time."""
    return F.sum("trip_distance") / total_hours()
