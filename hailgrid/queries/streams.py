"""Streaming jobs, each run until its input topics are consumed from start to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.plans.congestion import baseline_speeds
from hailgrid.sources.brokers import FolderBroker
from hailgrid.sources.tables import TableReader
from hailgrid.sources.topics import TRIPS, with_epoch_times
from hailgrid.streaming.analysis import (
    Analysis,
    CongestionStream,
    SurgeStream,
    WeatherStream,
)
from hailgrid.streaming.congestion import CongestionAlertStream, FinalCongestionStream
from hailgrid.streaming.demand import ApproximateSurgeStream, SlidingDemandStream
from hailgrid.streaming.instalments import IncrementalFeed
from hailgrid.streaming.jobs import StreamJob
from hailgrid.streaming.latest import CurrentWeatherStream, DriverStateStream
from hailgrid.streaming.matching import (
    MatchStream,
    RawSurgeStream,
    SurgeFeedStream,
    UnmatchedBookingsStream,
)
from hailgrid.streaming.raw import (
    ArchiveStream,
    TripDedupStream,
    build_archive_manifest,
)
from hailgrid.streaming.sessions import DriverSessionStream
from hailgrid.workspace import (
    materialize,
    resolve_output_folder,
    compute_scalar_aggregate,
)


def _run(
    job: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    keep: str | None,
    **arguments,
) -> DataFrame:
    broker = TableReader(spark, data_dir).broker
    return job(
        spark, resolve_output_folder(spark, keep, "stream"), **arguments
    ).run_to_end(broker)


def congestion_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Stream distance and duration per 5-second bucket and dropoff cell to an index and a table."""
    return _run(CongestionStream, spark, data_dir, keep)


def surge_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Stream 10-second distinct request and driver counts per cell to an index and a table."""
    return _run(SurgeStream, spark, data_dir, keep)


def weather_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Stream weather readings into a table of hourly intervals."""
    return _run(WeatherStream, spark, data_dir, keep)


def run_analysis_streams(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Run the three analysis streams, stop them halfway, resume, and report on their tables."""
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_folder(spark, keep, "analysis")
    records = tables.records_of_topics(Analysis.topics)
    arrival_ms = F.unix_millis("arrival_time")
    feed = IncrementalFeed(spark, f"{output_dir}/topics")
    feed.prepare(
        records,
        (arrival_ms > F.lit(compute_scalar_aggregate(records, F.avg(arrival_ms)))).cast(
            "int"
        ),
    )
    for _ in feed.deliveries():
        Analysis(spark, output_dir).run(feed.broker)
    return Analysis(spark, output_dir).report()


def booking_ping_match_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Join each booking to pings in the same cell within the preceding five seconds."""
    return _run(MatchStream, spark, data_dir, keep)


def surge_feed_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Publish matched booking-driver pairs to a surge topic and return its messages."""
    output_dir = resolve_output_folder(spark, keep, "stream")
    job = SurgeFeedStream(
        spark, output_dir, target=FolderBroker(spark, f"{output_dir}/topics")
    )
    messages = job.run_to_end(TableReader(spark, data_dir).broker)
    return with_epoch_times(messages).select("record_ts", "record_key", "payload")


def surge_from_raw_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Compute surge counts directly from the booking and ping streams."""
    return _run(RawSurgeStream, spark, data_dir, keep)


def unmatched_bookings_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Find bookings with no matching ping. Surge counts do not include this demand."""
    return _run(UnmatchedBookingsStream, spark, data_dir, keep)


def weather_table_upsert(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Upsert weather readings to maintain one current row per hour."""
    return _run(CurrentWeatherStream, spark, data_dir, keep)


def congestion_watermarked(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Aggregate congestion in daily batches with a watermark, dropping trips for closed buckets."""
    job = FinalCongestionStream(spark, resolve_output_folder(spark, keep, "stream"))
    return job.replay_by_day(TableReader(spark, data_dir).records(TRIPS))


def congestion_alert_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Flag five-minute buckets where a cell's live speed is well below its historical baseline."""
    baselines = materialize(
        baseline_speeds(TableReader(spark, data_dir).trip_history()), "baselines"
    )
    return _run(CongestionAlertStream, spark, data_dir, keep, baselines=baselines)


def topic_archive_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Archive all topics into date-partitioned folders and return the archive's manifest."""
    return build_archive_manifest(_run(ArchiveStream, spark, data_dir, keep))


def trip_dedup_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Deduplicate redelivered records in the trip topic."""
    return _run(TripDedupStream, spark, data_dir, keep)


def demand_sliding_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Count distinct requests per cell over a five-minute window that slides every minute."""
    return _run(SlidingDemandStream, spark, data_dir, keep)


def surge_approx_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Estimate hourly request and driver counts per cell using bounded memory."""
    return _run(ApproximateSurgeStream, spark, data_dir, keep)


def driver_latest_state_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Track each driver's last known position and availability."""
    return _run(DriverStateStream, spark, data_dir, keep)


def driver_sessions_stream(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Sessionise driver pings, starting a new session after a gap of more than five minutes."""
    return _run(DriverSessionStream, spark, data_dir, keep)
