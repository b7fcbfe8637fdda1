"""Command-line interface: `python -m hailgrid.llm <job> <data_dir> <output>`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from hailgrid.llm import queries
from hailgrid.session import build_session, local_settings

JOBS = (
    queries.jaccard_groups,
    queries.quality_verdicts,
    queries.license_matches,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.pseudonymized_documents,
    queries.chat_windows,
    queries.document_token_counts,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "python -m hailgrid.llm", description="Prepare a training corpus."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        subparser.set_defaults(run=job)
    args = parser.parse_args(argv)
    spark = build_session(args.job, local_settings(args.local) if args.local else {})
    args.run(spark, args.data_dir).write.parquet(args.output)
