"""Command-line interface: `python -m hailgrid <command>`."""

import inspect
import logging
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.clock import DAY, midnight_ms
from hailgrid.plans import congestion, datasets, loads, replay
from hailgrid.plans.index import CongestionIndex
from hailgrid.queries import all_queries
from hailgrid.session import build_session, local_settings
from hailgrid.sinks.connectors import elasticsearch_index, phoenix_table
from hailgrid.sources.brokers import Broker, FolderBroker, KafkaBroker
from hailgrid.sources.events import add_trip_columns
from hailgrid.sources.exports import read_trip_export, parse_trip_export
from hailgrid.sources.topics import TRIPS
from hailgrid.streaming.analysis import (
    Analysis,
    MirrorSinks,
    DualSinkJob,
    WeatherStream,
)
from hailgrid.streaming.congestion import CongestionAlertStream, FinalCongestionStream
from hailgrid.streaming.demand import ApproximateSurgeStream, SlidingDemandStream
from hailgrid.streaming.jobs import StreamJob, run_together
from hailgrid.streaming.latest import CurrentWeatherStream, DriverStateStream
from hailgrid.streaming.matching import (
    MatchStream,
    RawSurgeStream,
    SurgeFeedStream,
    UnmatchedBookingsStream,
)
from hailgrid.streaming.progress import logging_progress
from hailgrid.streaming.raw import ArchiveStream, TripDedupStream
from hailgrid.streaming.sessions import DriverSessionStream
from hailgrid.workspace import SharedPath, materialize

STREAMS = {
    **Analysis.kinds,
    "matches": MatchStream,
    "surge-feed": SurgeFeedStream,
    "raw-surge": RawSurgeStream,
    "unmatched-bookings": UnmatchedBookingsStream,
    "final-congestion": FinalCongestionStream,
    "congestion-alerts": CongestionAlertStream,
    "sliding-demand": SlidingDemandStream,
    "approximate-surge": ApproximateSurgeStream,
    "current-weather": CurrentWeatherStream,
    "driver-state": DriverStateStream,
    "driver-sessions": DriverSessionStream,
    "trip-dedup": TripDedupStream,
    "archive": ArchiveStream,
}

# Maps each keyed table to the functions that open it and apply incremental loads to it.
LOAD_TARGETS = {
    "hourly-congestion": (loads.hourly_congestion_table, loads.merge_congestion_loads),
    "latest-surge": (loads.latest_surge_table, loads.upsert_surge_loads),
}
CONGESTION_INDEX = "congestion-index"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = {**(local_settings(args.local) if args.local else {}), **dict(args.conf)}
    args.run(build_session(f"hailgrid {args.command}", settings), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "hailgrid", description="Analytics for ride-hailing events."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    _add_key_value_argument(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, add_arguments, handler in [
        ("generate", _add_generate_arguments, _run_generate),
        ("replay", _add_replay_arguments, _run_replay),
        ("analyse", _add_common_streaming_arguments, _run_analyse),
        ("stream", _add_stream_command_arguments, _run_stream),
        ("load", _add_load_arguments, _run_load),
        ("compact", _add_compact_arguments, _run_compact),
        ("backfill", _add_backfill_arguments, _run_backfill),
        ("query", _add_query_arguments, _run_query),
    ]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        add_arguments(subparser)
        subparser.set_defaults(run=handler)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _add_generate_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("trip_csv")
    parser.add_argument("weather_csv")
    parser.add_argument(
        "output", help="the four dataset folders in here are overwritten"
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="for sampling bookings and pings"
    )


def _run_generate(spark: SparkSession, args: Namespace) -> None:
    """Generate JSON-lines datasets from CSV exports."""
    paths = (args.trip_csv, args.weather_csv, args.output)
    datasets.generate_datasets(spark, *paths, seed=args.seed).show()


def _add_replay_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("dataset")
    parser.add_argument("topic")
    parser.add_argument("burst_size", type=int)
    parser.add_argument("pause_seconds", type=int)
    parser.add_argument(
        "key_fields", help="the fields of the message key, separated by commas"
    )
    parser.add_argument(
        "--quarantine", required=True, help="overwritten with the bad lines"
    )
    parser.add_argument(
        "--no-wait", action="store_true", help="pace only the records' timestamps"
    )
    parser.add_argument(
        "--linger",
        type=float,
        default=0,
        metavar="SECONDS",
        help="gather due bursts this long",
    )
    _add_broker_arguments(parser)


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Send a JSON-lines dataset to a topic in bursts."""
    rate_limit = replay.RateLimit(args.burst_size, args.pause_seconds)
    route = replay.Route(args.topic, tuple(args.key_fields.split(",")))
    replayer = replay.Replay(_create_broker(spark, args), rate_limit, args.quarantine)
    replayer.send_dataset(
        args.dataset, route, None if args.no_wait else time, args.linger
    )


def _run_analyse(spark: SparkSession, args: Namespace) -> None:
    """Run the congestion, surge and weather streams."""
    analysis = Analysis(
        spark, args.output, **{n: _mirrors(args, n) for n in Analysis.kinds}
    )
    with logging_progress(analysis.jobs.values()):
        analysis.run(_create_source_broker(spark, args), live=not args.catch_up)
    analysis.report().orderBy("table_name", "report_day").show(args.rows)


def _mirrors(args: Namespace, job: str) -> MirrorSinks:
    name = args.prefix + job.replace("-", "_")
    nodes = args.elasticsearch
    zookeeper = args.phoenix
    return MirrorSinks(
        nodes and elasticsearch_index(nodes, name, dict(args.elasticsearch_option)),
        zookeeper and phoenix_table(zookeeper, name, dict(args.phoenix_option)),
    )


def _add_stream_command_arguments(parser: ArgumentParser) -> None:
    _add_common_streaming_arguments(parser)
    parser.add_argument(
        "jobs", nargs="+", choices=STREAMS, metavar="job", help=", ".join(STREAMS)
    )
    parser.add_argument(
        "--history", metavar="TRIP_CSV", help="usual speeds for congestion-alerts"
    )
    parser.add_argument(
        "--finish",
        action="store_true",
        help="the topics are complete: close all windows for good",
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming jobs concurrently, or sequentially with --finish."""
    broker = _create_source_broker(spark, args)

    def create_job(name: str) -> StreamJob:
        job_class, kwargs = STREAMS[name], {}
        if issubclass(job_class, (DualSinkJob, WeatherStream)):
            kwargs["mirrors"] = _mirrors(args, name)
        if job_class is SurgeFeedStream:
            kwargs["target"] = broker
        if job_class is CongestionAlertStream:
            if not args.history:
                raise SystemExit(f"{name} needs --history")
            speeds = congestion.baseline_speeds(_read_trip_history(spark, args.history))
            kwargs["baselines"] = materialize(speeds, "baselines")
        return job_class(spark, f"{args.output}/{name}", **kwargs)

    jobs = {name: create_job(name) for name in args.jobs}
    with logging_progress(jobs.values()):
        if args.finish:
            for job in jobs.values():
                job.run_to_end(broker)
        else:
            run_together(jobs.values(), broker, live=not args.catch_up)
    for name, job in jobs.items():
        print(name)
        job.result().show(args.rows)
        if isinstance(job, FinalCongestionStream):
            job.write_late_report(broker.read(TRIPS.name)).show()


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=[*LOAD_TARGETS, CONGESTION_INDEX])
    parser.add_argument("topics", help="a folder of Parquet topic logs")
    parser.add_argument("table")
    parser.add_argument(
        "days",
        nargs="+",
        type=_parse_completed_day,
        metavar="day",
        help="a UTC day that is over",
    )


def _parse_completed_day(text: str) -> date:
    """Parse an ISO date, rejecting UTC days that have not ended.

    Each day is loaded only once, so loading it early would lose records that arrive later.
    """
    day = date.fromisoformat(text)
    if day >= datetime.now(UTC).date():
        raise ArgumentTypeError(f"{day} is not over yet")
    return day


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Merge records that arrived on the given days into a table; each day is loaded only once."""
    broker = FolderBroker(spark, args.topics)
    epoch_days = [midnight_ms(day) // DAY for day in args.days]
    if args.kind == CONGESTION_INDEX:
        for epoch_day in epoch_days:
            CongestionIndex(spark, args.table).append(
                broker.read(TRIPS.name, [epoch_day]), epoch_day
            )
    else:
        open_table, apply_loads = LOAD_TARGETS[args.kind]
        apply_loads(open_table(spark, args.table), broker, epoch_days)


def _add_compact_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("index", help=f"a table that `load {CONGESTION_INDEX}` fills")
    parser.add_argument(
        "last_old_day", type=date.fromisoformat, help="kept by hour up to this day"
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a congestion index's partial aggregates and roll up old days by hour."""
    CongestionIndex(spark, args.index).compact(args.last_old_day)


def _add_backfill_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("trip_csv")
    parser.add_argument("table")
    parser.add_argument(
        "--day", type=date.fromisoformat, action="append", help="default: all"
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill congestion data for the selected days from trip CSV."""
    congestion.backfill(_read_trip_history(spark, args.trip_csv), args.table, args.day)


def _add_query_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=all_queries(), metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="a new folder for the result as Parquet")
    parser.add_argument(
        "--keep", metavar="FOLDER", help="a new folder for the job's own tables"
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query, kwargs = all_queries()[args.name], {}
    if args.keep:
        if "keep" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} writes no tables; --output keeps its result")
        if SharedPath(spark, args.keep).names():
            raise SystemExit(f"{args.keep} is not empty")
        kwargs["keep"] = args.keep
    result = query(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _read_trip_history(spark: SparkSession, path: str) -> DataFrame:
    return add_trip_columns(parse_trip_export(read_trip_export(spark, path)))


def _add_common_streaming_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "output", help="holds checkpoints and tables; reuse it to resume"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop at the end of the topics"
    )
    parser.add_argument(
        "--elasticsearch", metavar="NODES", help="copy the indexes there"
    )
    parser.add_argument("--phoenix", metavar="ZOOKEEPER", help="copy the tables there")
    parser.add_argument("--prefix", default="", help="for the names of those copies")
    _add_key_value_argument(
        parser, "--elasticsearch-option", "an option of the Elasticsearch connector"
    )
    _add_key_value_argument(
        parser, "--phoenix-option", "an option of the Phoenix connector"
    )
    _add_broker_arguments(parser)


def _add_broker_arguments(parser: ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--topics", metavar="FOLDER", help="a folder of Parquet topic logs"
    )
    parser.add_argument(
        "--max-files-per-batch", type=int, help="a rate limit for folder topics"
    )
    _add_key_value_argument(
        parser, "--topic-name", "a topic's name on Kafka, such as trip_topic=trips"
    )
    _add_key_value_argument(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )


def _create_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(
            spark, args.kafka, dict(args.topic_name), dict(args.kafka_option)
        )
    return FolderBroker(spark, args.topics, args.max_files_per_batch)


def _create_source_broker(spark: SparkSession, args: Namespace) -> Broker:
    """Create the broker to read from, failing fast if the topics folder does not exist.

    Streams treat a missing topic as empty, so a mistyped path would otherwise go unnoticed.
    """
    if args.topics and not SharedPath(spark, args.topics).exists():
        raise SystemExit(f"there is no folder {args.topics}")
    return _create_broker(spark, args)


def _add_key_value_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
