"""Data loss detection for folder topics whose files were removed before a stream read them.

The Kafka source fails on data loss, but Spark's file source silently skips it. This module compares
the files recorded in the checkpoint with those recorded in each topic's publication receipts.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from hailgrid.sources.brokers import FolderBroker
from hailgrid.workspace import SharedPath


class RecordsLostError(OSError):
    """Raised when records are lost before a stream has committed them."""


def fail_if_records_lost(
    broker: FolderBroker, checkpoint: str, starts: Mapping[str, int]
) -> None:
    """Raise on data loss. `starts` maps each topic to its first required publication number."""
    committed = defaultdict(set)
    for path, is_committed in _iter_checkpoint_source_files(
        SharedPath(broker.spark, checkpoint)
    ):
        if is_committed:
            committed[path.split("/")[-3]].add(_parse_partition_and_filename(path))
        elif not SharedPath(broker.spark, path).exists():
            raise RecordsLostError(f"unread records were lost with {path}")
    for topic, start in starts.items():
        for publication in broker.publications(topic):
            if (
                publication.number >= start
                and len(committed[publication.name]) < publication.files
            ):
                folder = SharedPath(broker.spark, broker.path(topic)) / publication.name
                available = map(
                    _parse_partition_and_filename, folder.matching("*/*.parquet")
                )
                if (
                    len(committed[publication.name].union(available))
                    < publication.files
                ):
                    raise RecordsLostError(f"unread records were lost from {folder}")


def _parse_partition_and_filename(path: str) -> tuple[str, ...]:
    return tuple(path.split("/")[-2:])


def _iter_checkpoint_source_files(checkpoint: SharedPath) -> Iterator[tuple[str, bool]]:
    """Yield `(path, is_committed)` for every source file assigned to a batch in the checkpoint."""
    commits = [int(name) for name in (checkpoint / "commits").names() if name.isdigit()]
    # An offset log has two header lines, followed by the batch's end offset for each source.
    offsets = (
        (checkpoint / f"offsets/{max(commits)}").text().splitlines()[2:]
        if commits
        else []
    )
    for source in map(int, (checkpoint / "sources").names()):
        end = (
            json.loads(offsets[source])["logOffset"]
            if offsets and offsets[source] != "-"
            else -1
        )
        folder = checkpoint / f"sources/{source}"
        log_files = [
            name for name in folder.names() if name.removesuffix(".compact").isdigit()
        ]
        for log_file in sorted(
            log_files, key=lambda name: -int(name.removesuffix(".compact"))
        ):
            for entry in map(json.loads, (folder / log_file).text().splitlines()[1:]):
                yield unquote(entry["path"]), entry["batchId"] <= end
            if log_file.endswith(".compact"):
                break
