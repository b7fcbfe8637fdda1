"""Streams that match bookings to pings, with five seconds of allowed lateness.

The watermark lags the slower topic by the allowed lateness, and older records are dropped. Each
micro-batch is unioned with the few seconds of records still pending and matched by the batch plans.
Only pending records carry over to the next batch. Unlike a stream-stream join, this never holds a
backlog in state, and it splits skewed slots based on the contents of each batch.
"""

import logging
import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import MICROS_PER_MS, SECOND
from hailgrid.plans import pairing, surge
from hailgrid.sinks.tables import AppendTable
from hailgrid.sources import events
from hailgrid.sources.brokers import Broker
from hailgrid.sources.topics import BOOKINGS, PINGS, SURGE
from hailgrid.streaming.analysis import SurgeStream, DualSinkJob
from hailgrid.streaming.jobs import LATENESS_SECONDS, TableJob
from hailgrid.workspace import cached

_log = logging.getLogger(__name__)

_LATENESS_US = LATENESS_SECONDS * SECOND * MICROS_PER_MS
_BEGINNING, _END = -(2**62), 2**62
# Load ID for flushing pending records at the end of input. Regular batch IDs start at 0.
_FINAL_LOAD_ID = -1


def _compute_watermark(records: DataFrame) -> int:
    max_times = [
        time for _, time in records.groupBy("is_booking").max("record_us").collect()
    ]
    return min(max_times) - _LATENESS_US if len(max_times) == 2 else _BEGINNING


class _MatchingJob(TableJob):
    topics = (BOOKINGS, PINGS)
    # Bookings are finalized in whole buckets of this duration.
    bucket_us = 1

    @property
    def open_records(self) -> AppendTable:
        return self.append_table(
            "open", pairing.BOOKINGS_AND_PINGS_SCHEMA, time_column=None
        )

    def source(self, bookings: DataFrame, pings: DataFrame) -> DataFrame:
        return pairing.union_bookings_and_pings(
            events.bookings(bookings), events.pings(pings)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # `open_records` is written last, so any batch recorded there has been fully processed.
        if not self.open_records.missing_loads([batch_id]):
            return
        pending, watermark = self._held(), _BEGINNING
        with cached(batch):
            if batch_id:
                watermark = _END if self._has_ended() else _compute_watermark(pending)
                if late_count := batch.filter(F.col("record_us") < watermark).count():
                    message = "%s batch %d dropped %d rows behind the watermark"
                    _log.warning(message, self.folder, batch_id, late_count)
            records = batch.filter(F.col("record_us") >= watermark).unionByName(pending)
            self._advance(
                records, max(watermark, _compute_watermark(records)), batch_id
            )

    @abstractmethod
    def decide(self, records: DataFrame, cutoff_us: int, load_id: int) -> None:
        """Compute and write the output for `records`. Input before `cutoff_us` is complete."""

    def _held(self) -> DataFrame:
        return self.open_records.read().withColumn("is_new", F.lit(False))

    def _has_ended(self) -> bool:
        return not self.open_records.missing_loads([_FINAL_LOAD_ID])

    def _advance(self, records: DataFrame, watermark: int, load_id: int) -> None:
        event_us = F.col("record_us")
        cutoff_us = watermark - watermark % self.bucket_us
        self.decide(records, cutoff_us, load_id)
        expiry_us = F.when(F.col("is_booking"), event_us).otherwise(
            event_us + pairing.SLOT_US
        )
        self.open_records.replace(
            records.filter(expiry_us >= cutoff_us).hint("rebalance"), load_id
        )


class _EagerMatchingJob(_MatchingJob):
    """Emits a pair as soon as both of its records have arrived."""

    def decide(self, records: DataFrame, cutoff_us: int, load_id: int) -> None:
        with cached(pairing.find_skewed_slots(records)) as skewed_slots:
            self.emit(pairing.join_bookings_to_pings(records, skewed_slots), load_id)

    @abstractmethod
    def emit(self, pairs: DataFrame, load_id: int) -> None:
        """Write a batch's pairs. Must be idempotent."""


class _DeferredMatchingJob(_MatchingJob):
    """Finalizes a booking only after all of its candidate pings have arrived."""

    def run_to_end(self, broker: Broker) -> DataFrame:
        """Process all input and flush pending bookings. Any subsequent record is late."""
        self.catch_up(broker)
        if not self._has_ended():
            self._advance(self._held(), _END, _FINAL_LOAD_ID)
        return self.result()


class MatchStream(_EagerMatchingJob):
    """Appends every matching booking-ping pair to a table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "booking_record_id bigint, ping_record_id bigint, geohash string, booking_id string,"
            " driver_id string, booking_ts bigint, ping_ts bigint"
        )
        self.table = self.append_table("table", schema, time_column=None)

    def emit(self, pairs: DataFrame, load_id: int) -> None:
        self.table.append(pairs, load_id)

    def result(self) -> DataFrame:
        return self.table.read()


class SurgeFeedStream(_EagerMatchingJob):
    """Publishes matched pairs to the surge topic, for deployments without an external feed.

    Publishing to a folder topic is idempotent. Kafka may receive the last batch again after a
    restart, but duplicates do not affect distinct counts.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Broker):
        super().__init__(spark, folder)
        self._target = target

    def emit(self, pairs: DataFrame, load_id: int) -> None:
        sender_id = self.first_choice("sender", lambda: uuid.uuid4().hex)
        self._target.publish(
            SURGE.name, pairing.to_surge_records(pairs), f"{sender_id}.{load_id}"
        )

    def result(self) -> DataFrame:
        return self._target.read(SURGE.name)


class UnmatchedBookingsStream(_DeferredMatchingJob):
    """Emits each booking record with no matching ping once a match can no longer arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "record_id bigint, booking_id string, geohash string, booking_ts bigint"
        )
        self.table = self.append_table("table", schema, "booking_ts")

    def decide(self, records: DataFrame, cutoff_us: int, load_id: int) -> None:
        finalized = records.filter(F.col("record_us") < cutoff_us)
        self.table.append(pairing.find_unpaired_bookings(finalized), load_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RawSurgeStream(_DeferredMatchingJob, DualSinkJob):
    """Writes surge counts to both sinks directly from bookings and pings, without forming pairs."""

    schema, keys = SurgeStream.schema, SurgeStream.keys
    bucket_us = surge.BUCKET_MS * MICROS_PER_MS

    def decide(self, records: DataFrame, cutoff_us: int, load_id: int) -> None:
        finalized = records.filter(F.col("record_us") < cutoff_us)
        self.deliver(pairing.surge_counts(finalized), load_id)
