"""Per-batch progress logging, for monitoring stream throughput and dropped late records."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Condition
from uuid import UUID

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from hailgrid.streaming.jobs import StreamJob

_log = logging.getLogger(__name__)

_LAST_EVENTS_TIMEOUT_SECONDS = 10


class ProgressLog(StreamingQueryListener):
    """Logs streaming query events. Each query is named after its job's folder."""

    def __init__(self):
        self._running: set[UUID] = set()
        self._changed = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("%s started as stream %s", event.name, event.id)
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        batch = event.progress
        label = f"{batch.name} batch {batch.batchId}"
        _log.info(
            "%s read %d records in %d ms",
            label,
            batch.numInputRows,
            batch.batchDuration,
        )
        # This metric may count partial aggregates rather than input records.
        if dropped := sum(
            state.numRowsDroppedByWatermark for state in batch.stateOperators
        ):
            _log.warning("%s dropped %d rows behind the watermark", label, dropped)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info("stream %s %s", event.id, "failed" if event.exception else "stopped")
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def wait_for_last_events(self) -> None:
        """Wait for termination events, which arrive asynchronously shortly after a query ends."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _LAST_EVENTS_TIMEOUT_SECONDS
            )


@contextmanager
def logging_progress(jobs: Iterable[StreamJob]) -> Iterator[None]:
    """Log batch progress for `jobs` for the duration of the `with` block."""
    listener = ProgressLog()
    sessions = {job.stream_session for job in jobs}
    for session in sessions:
        session.streams.addListener(listener)
    try:
        yield
    finally:
        listener.wait_for_last_events()
        for session in sessions:
            session.streams.removeListener(listener)
