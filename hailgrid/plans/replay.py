"""Replay JSON-lines datasets into topics as keyed messages, in rate-limited bursts."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import SECOND
from hailgrid.functions.payloads import is_malformed, parse_fields
from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.session import run_concurrently
from hailgrid.sinks.json_lines import write_ordered_json
from hailgrid.sinks.parquet import write_table
from hailgrid.sources.brokers import Broker
from hailgrid.sources.lines import read_numbered_lines
from hailgrid.sources.topics import BOOKINGS, PINGS, TRIPS, WEATHER
from hailgrid.workspace import materialize


@dataclass(frozen=True)
class Route:
    """A dataset's target topic and the fields that make up its message key."""

    topic: str
    key_fields: tuple[str, ...]


ROUTES = {
    "trips": Route(TRIPS.name, ("pickup_epoch", "dropoff_epoch")),
    "booking-requests": Route(BOOKINGS.name, ("booking_id",)),
    "driver-ping": Route(PINGS.name, ("driver_id", "driver_available")),
    "weather": Route(WEATHER.name, ("start_epoch", "condition")),
}


@dataclass(frozen=True)
class RateLimit:
    """A pause of `pause_seconds` after every `burst_size` lines, whether or not they were sent."""

    burst_size: int
    pause_seconds: int

    def __post_init__(self):
        if self.burst_size < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a burst holds at least one line and a pause is not negative"
            )

    def send_second(self) -> Column:
        """Return the scheduled send time for each `line_number`, in seconds from the start."""
        return F.expr(f"(line_number div {self.burst_size}) * {self.pause_seconds}")


def to_messages(lines: DataFrame, routes: Mapping[str, Route]) -> DataFrame:
    """Replace the `line_text` of each `dataset` with `status`, `message_key` and `message_value`.

    The status is `bad_json` if the line is not a single JSON object, `bad_key` if its message key
    cannot be built, and `sent` otherwise.
    """
    key = F.coalesce(
        *(
            F.when(F.col("dataset") == dataset, _message_key(route.key_fields))
            for dataset, route in routes.items()
        )
    )
    status = (
        F.when(F.col("malformed"), "bad_json")
        .when(F.col("message_key").isNull(), "bad_key")
        .otherwise("sent")
    )
    value = F.expr("trim(TRAILING ' \t\r\n' FROM line_text)")
    return (
        lines.withColumn("malformed", is_malformed("line_text"))
        .withColumn("message_key", F.when(~F.col("malformed"), key))
        .withColumns({"status": status, "message_value": value})
        .drop("line_text", "malformed")
    )


def _message_key(key_fields: Sequence[str]) -> Column:
    """Build a comma-separated message key from the values of `key_fields`.

    The key is null if any field is missing, a non-integer number, an array or an object.
    """

    def parse_as(sql_type: str) -> Column:
        schema = ", ".join(f"`{name}` {sql_type}" for name in dict.fromkeys(key_fields))
        return parse_fields("line_text", schema)

    def format_field(fields: Column, name: str) -> Column:
        field_type = F.schema_of_variant(fields[name])
        text = fields[name].cast("string")
        oversized_integer = F.regexp_substr(
            parse_as("string")[name], F.lit(r"\A-?\d+\z")
        )
        # Consumers expect null and booleans to be formatted as None, True and False.
        return (
            F.when(field_type.isin("STRING", "BIGINT"), text)
            .when(field_type == "BOOLEAN", F.initcap(text))
            .when(field_type == "VOID", "None")
            .otherwise(oversized_integer)
        )

    def concat_fields(fields: Column) -> Column:
        parts = [
            part
            for name in key_fields
            for part in (F.lit(","), format_field(fields, name))
        ]
        return F.concat(*parts[1:])

    # Bind the parsed line to a lambda argument so it is parsed once, not once per field access.
    return F.transform(F.array(parse_as("variant")), concat_fields)[0]


class Clock(Protocol):
    """The subset of the `time` module used for rate limiting."""

    def monotonic(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


@dataclass(frozen=True)
class Replay:
    """Publishes lines to `broker` in order and overwrites the quarantine with the invalid ones.

    Each record's timestamp is its scheduled send time, counted from `start_ms` (default: now). A
    `token` makes unthrottled sends to a folder-backed topic idempotent.
    """

    broker: Broker
    pace: RateLimit
    quarantine_path: str
    start_ms: int | None = None
    token: str | None = None

    def send_dataset(
        self,
        path: str,
        route: Route,
        clock: Clock | None = time,
        linger_seconds: float = 0,
    ) -> None:
        """Publish a JSON-lines file or folder.

        Without a `clock`, sending is unthrottled and the rate limit only affects the timestamps.
        All due bursts are published together, so a slow job never makes the replay fall behind.
        Buffering due bursts for up to `linger_seconds` results in fewer jobs and larger files.
        """

        def build_messages(lines: DataFrame) -> DataFrame:
            return to_messages(lines.withColumn("dataset", F.lit(path)), {path: route})

        messages = read_numbered_lines(self.broker.spark, path, build_messages)
        self._quarantine(messages)
        messages = messages.repartitionByRange("line_number")
        burst_size = self.pace.burst_size
        pause = self.pace.pause_seconds
        if clock is None or not pause:
            self.broker.publish(
                route.topic, self._records(messages, self._start()), self.token
            )
            return
        # Materialize in line order so each job can use Parquet statistics to skip other bursts.
        messages = materialize(messages.sortWithinPartitions("line_number"), "messages")
        num_lines = messages.count()
        start_ms = self._start()
        started_at = clock.monotonic()
        offset = 0
        while offset < num_lines:
            next_due = (
                started_at
                + offset // burst_size * pause
                + (linger_seconds if offset else 0)
            )
            if (wait_seconds := next_due - clock.monotonic()) > 0:
                clock.sleep(wait_seconds)
            end_offset = max(
                int((clock.monotonic() - started_at) // pause + 1) * burst_size,
                offset + burst_size,
            )
            batch = messages.filter(
                F.col("line_number").between(offset, end_offset - 1)
            )
            ordered = batch.repartitionByRange("line_number")
            self.broker.publish(
                route.topic, self._records(ordered, start_ms, first_line=offset)
            )
            offset = end_offset

    def send_line_table(
        self, lines: DataFrame, routes: Mapping[str, Route] = ROUTES
    ) -> DataFrame:
        """Publish a table of several datasets' lines (`dataset`, `line_id`, `line_text`) at once.

        Returns every line's message, status and `send_second`. Send times are computed per dataset.
        """
        unnumbered = to_messages(lines, routes).withColumn("one", F.lit(1))
        numbered = ordered_scan(
            unnumbered, ["dataset"], ["line_id"], line_number=sum_before("one")
        )
        messages = materialize(numbered.drop("one"), "messages")
        start_ms = self._start()

        def send(topic: str) -> None:
            datasets = [
                dataset for dataset, route in routes.items() if route.topic == topic
            ]
            for index, dataset in enumerate(datasets):
                records = self._records(
                    messages.filter(F.col("dataset") == dataset), start_ms
                )
                self.broker.publish(
                    topic, records, self.token and f"{self.token}.{index}"
                )

        send_jobs = (
            partial(send, topic) for topic in {route.topic for route in routes.values()}
        )
        run_concurrently(
            lines.sparkSession, partial(self._quarantine, messages), *send_jobs
        )
        return messages.select(
            "line_id",
            "dataset",
            "status",
            "message_key",
            "message_value",
            self.pace.send_second().alias("send_second"),
        )

    def _start(self) -> int:
        return time.time_ns() // 1_000_000 if self.start_ms is None else self.start_ms

    def _records(
        self, messages: DataFrame, start_ms: int, first_line: int = 0
    ) -> DataFrame:
        scheduled_time = F.timestamp_millis(self.pace.send_second() * SECOND + start_ms)
        return messages.filter(F.col("status") == "sent").select(
            (F.col("line_number") - first_line).alias("record_id"),
            scheduled_time.alias("record_time"),
            scheduled_time.alias("arrival_time"),
            F.col("message_key").alias("record_key"),
            F.col("message_value").alias("payload"),
        )

    def _quarantine(self, messages: DataFrame) -> None:
        rejects = messages.filter(F.col("status") != "sent").drop("message_key")
        write_table(rejects.withColumnRenamed("status", "reason"), self.quarantine_path)


def export_in_pickup_order(trip_records: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with all trip records and raw payloads, sorted by pickup time and id.

    Returns each record's `record_id`, `pickup_epoch` and `row_position`, read back from the files.
    """
    records = trip_records.select(
        "record_id",
        parse_fields("payload", "pickup_epoch bigint")["pickup_epoch"].alias(
            "pickup_epoch"
        ),
        F.unix_millis("record_time").alias("record_ts"),
        "record_key",
        "payload",
    )
    write_ordered_json(records, path, ["pickup_epoch", "record_id"])

    def parse_sort_keys(lines: DataFrame) -> DataFrame:
        sort_keys = parse_fields("line_text", "record_id bigint, pickup_epoch bigint")
        return lines.withColumn("head", sort_keys).drop("line_text")

    return read_numbered_lines(records.sparkSession, path, parse_sort_keys).select(
        "head.*", (F.col("line_number") + 1).alias("row_position")
    )
