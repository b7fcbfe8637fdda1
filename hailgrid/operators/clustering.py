"""k-means on positions, with the points left distributed and only the centres collected."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Centroid(NamedTuple):
    latitude: float
    longitude: float
    points: int


def centroid_aggregates() -> list[Column]:
    """The aggregates that make a `Centre` of a group of points."""
    return [
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count("*").alias("points"),
    ]


def refine_centroids(
    points: DataFrame, centres: Sequence[Centroid], passes: int, longitude_weight: float
) -> list[Centroid]:
    """Give every point to its nearest centre and move each centre to their mean, `passes` times.

    Nearness is the squared difference in latitude plus the weighted one in longitude. Ties go to
    the earlier centre, and a centre without points stays where it is.
    """
    centres = list(centres)
    for _ in range(passes if centres else 0):
        places = ", ".join(f"array({c.latitude!r}D, {c.longitude!r}D)" for c in centres)
        nearness = ", ".join(
            f"pow(latitude - places[{i}][0], 2)"
            f" + {longitude_weight!r}D * pow(longitude - places[{i}][1], 2)"
            for i in range(len(centres))
        )
        # Passed in as data, the centres are no part of the generated code, which is then reused.
        means = (
            points.selectExpr("*", f"explode(array(array({places}))) AS places")
            .withColumn("nearness", F.expr(f"array({nearness})"))
            .groupBy(F.expr("array_position(nearness, array_min(nearness)) - 1"))
            .agg(*centroid_aggregates())
        )
        moved = {index: Centroid(*mean) for index, *mean in means.collect()}
        centres = [
            moved.get(i, centre._replace(points=0)) for i, centre in enumerate(centres)
        ]
    return centres
