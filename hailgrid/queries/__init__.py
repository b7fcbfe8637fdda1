"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also accept `keep`, the output folder. If it is omitted, tables are written
to a temporary folder in the session's shared storage, which lasts until the application ends.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailgrid.queries import (
    datasets,
    fleet,
    loads,
    models,
    network,
    quality,
    streams,
    surge,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        datasets,
        streams,
        loads,
        quality,
        traffic,
        surge,
        fleet,
        network,
        models,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
