"""End-to-end pipelines that replay files to topics and stream them into output tables.

The replay is not throttled; the rate limit only determines record timestamps. An interrupted
pipeline resumes when it is rerun with the same `folder`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.trips import DROPOFF, PICKUP
from hailgrid.plans import replay
from hailgrid.sinks.json_lines import write_ordered_json
from hailgrid.sources.brokers import FolderBroker
from hailgrid.sources.exports import parse_trip_export
from hailgrid.streaming.analysis import CongestionStream, MirrorSinks
from hailgrid.streaming.matching import RawSurgeStream

# A fixed idempotency token keeps a restarted pipeline from publishing its lines twice.
_TOKEN = "chain"


def run_congestion_pipeline(
    trip_export: DataFrame, folder: str, rate_limit: replay.RateLimit, start_ms: int
) -> DataFrame:
    """Parse a trip export, write it as JSON Lines, replay it and run the congestion stream."""
    spark = trip_export.sparkSession
    # Sort by every column the congestion job reads, so the result is independent of file layout.
    sort_columns = ["pickup_epoch", "dropoff_epoch", *PICKUP, *DROPOFF, "trip_distance"]
    dataset_path = f"{folder}/trips"
    write_ordered_json(parse_trip_export(trip_export), dataset_path, sort_columns)
    broker = FolderBroker(spark, f"{folder}/topics")
    replayer = replay.Replay(
        broker, rate_limit, f"{folder}/quarantine", start_ms, _TOKEN
    )
    replayer.send_dataset(dataset_path, replay.ROUTES["trips"], clock=None)
    return CongestionStream(spark, f"{folder}/congestion").run_to_end(broker)


def run_surge_pipeline(
    lines: DataFrame,
    folder: str,
    rate_limit: replay.RateLimit,
    start_ms: int,
    mirrors: MirrorSinks = MirrorSinks(),
) -> DataFrame:
    """Replay the bookings and pings in `lines`, match them and write the surge counts.

    Returns the rows of both sinks, with a `store` column set to "index" or "table".
    """
    spark = lines.sparkSession
    routes = {name: replay.ROUTES[name] for name in ("booking-requests", "driver-ping")}
    broker = FolderBroker(spark, f"{folder}/topics")
    replayer = replay.Replay(
        broker, rate_limit, f"{folder}/quarantine", start_ms, _TOKEN
    )
    replayer.send_line_table(lines.filter(F.col("dataset").isin(*routes)), routes)
    job = RawSurgeStream(spark, f"{folder}/surge", mirrors)
    table_df = job.run_to_end(broker).selectExpr("'table' AS store", "*")
    return table_df.union(job.index.read().selectExpr("'index'", *job.table.columns))
