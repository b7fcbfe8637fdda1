"""Builders for small input tables. All values, including the malformed ones, are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hailgrid.sources.exports import TRIP_COLUMNS, WEATHER_HEADERS
from hailgrid.sources.topics import ALL_TOPICS

# Monday 2024-03-25 00:00:00 UTC, in epoch milliseconds.
MIDNIGHT_MS = 1_711_324_800_000

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "record_time": _UTC_TIMESTAMP,
        "arrival_time": _UTC_TIMESTAMP,
        "record_key": pa.string(),
        "payload": pa.string(),
    }
)
SCHEMAS = {
    **{topic.name: _RECORD_SCHEMA for topic in ALL_TOPICS},
    "trip_csv": pa.schema(dict.fromkeys(TRIP_COLUMNS, pa.string())),
    "weather_csv": pa.schema(dict.fromkeys(WEATHER_HEADERS.values(), pa.string())),
    "trip_lines": pa.schema(
        {"line_id": "int64", "file_name": "string", "line_text": "string"}
    ),
    "replay_lines": pa.schema(
        {"line_id": "int64", "dataset": "string", "line_text": "string"}
    ),
}


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    schema = SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each given table as three unevenly sized Parquet files. Other tables are empty."""
    for table in SCHEMAS:
        rows = list(tables.get(table, ()))
        offsets = (
            [0, len(rows) * 4 // 7, len(rows) * 6 // 7, len(rows)] if rows else [0, 0]
        )
        for part, (start, end) in enumerate(pairwise(offsets)):
            write_rows(
                data_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[start:end],
            )
    return str(data_dir)


def make_record(
    record_id: int, seconds: float, payload: dict | str | None, arrival=None, key=None
):
    """Build a topic record from record and arrival times given in seconds after MIDNIGHT_MS."""
    times = (seconds, seconds if arrival is None else arrival)
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return (
        record_id,
        *(MIDNIGHT_MS * 1000 + round(time * 1e6) for time in times),
        key,
        text,
    )


def trip(
    pickup=(45.001, -33.749), dropoff=(45.001, -33.749), minutes=6.0, **overrides
) -> dict:
    """Build a trip payload. Defaults to a one-mile, six-minute trip within geohash g20000."""
    start = overrides.get("pickup_epoch", MIDNIGHT_MS)
    return {
        "pickup_epoch": start,
        "dropoff_epoch": start + round(minutes * 60_000),
        "pickup_latitude": pickup[0],
        "pickup_longitude": pickup[1],
        "dropoff_latitude": dropoff[0],
        "dropoff_longitude": dropoff[1],
        "trip_distance": 1.0,
        "fare_amount": 8.0,
        "total_amount": 9.5,
        **overrides,
    }


def make_booking(booking_id, coords=(45.001, -33.749)) -> dict:
    return {
        "booking_id": booking_id,
        "booking_latitude": coords[0],
        "booking_longitude": coords[1],
    }


def make_ping(
    driver_id, coords=(45.001, -33.749), available=1, last_ping=MIDNIGHT_MS
) -> dict:
    return {
        "driver_id": driver_id,
        "driver_last_ping": last_ping,
        "driver_available": available,
        "driver_latitude": coords[0],
        "driver_longitude": coords[1],
    }


def make_pair(geohash, booking_id, driver_id) -> dict:
    return {
        "BOOKING_GEOHASH": geohash,
        "BOOKING_ID": booking_id,
        "DRIVER_ID": driver_id,
    }


def exported(payload: dict) -> list[str | None]:
    """Convert a trip payload to a row of the trip CSV export."""
    pickup, dropoff, *numbers = payload.values()
    datetimes = (datetime.fromtimestamp(ms // 1000, UTC) for ms in (pickup, dropoff))
    times = (f"{dt:%Y-%m-%d %H:%M:%S}" for dt in datetimes)
    return [
        *times,
        *(None if number is None else str(number) for number in numbers),
        "1",
        None,
    ]


class _EdgeCaseGenerator:
    """Generate random rows from few timestamps, cells and ids to force ties and boundary cases."""

    ODD_PLACES = [
        (0, 0),
        (-0.0, 0.0),
        (0, 1),
        (None, 0),
        (None, 1),
        (91, 10),
        (45, -181),
        (90, 180),
        (89.999, 179.999),
        (-90, -180),
        (10, 179.9999),
        (10, -179.9999),
        (45, -33.75),
        (44.99999999999999, -33.75000000000001),
    ]
    ODD_IDS = [None, "", "d1", "D1 ", "Ｄ1", "😀"]
    CELLS = [
        "g20000",
        "g20000",
        "g20001",
        "g0pbpb",
        "erbpbp",
        "zzzzzz",
        "bpbpbp",
        "000000",
    ]
    ODD_CELLS = [None, "", "G20000", "g2000", "g20000 ", "g2000a"]
    MALFORMED = [
        None,
        "",
        "42",
        "null",
        "[{}]",
        "{bad",
        "keep-alive",
        '"text"',
        '{"a":1',
    ]
    CONDITIONS = ["Rain", "rain ", "RAIN", "Clear", " Clear", "Grésil", "", None]
    ODD_NUMBERS = [
        None,
        "",
        "N/A",
        "1,5",
        " 2.5 ",
        ".50",
        "1e1",
        "+3.",
        "NaN",
        "1d",
        "-9999",
    ]
    ODD_TIMES = [
        None,
        "2024-02-30 10:00:00",
        "2024-03-10 02:30:00",
        "2024-03-01T10:00:00",
        "2024-3-1",
    ]
    CLOCKS = [
        "12:51 AM",
        "12:51 PM",
        "11:05 pm",
        "01:00 am",
        "1:00 a.m.",
        "7:47",
        "13:00 PM",
        None,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, edge_cases: Sequence, default, chance: float = 0.12):
        return self.pick(edge_cases) if self.random.random() < chance else default

    def seconds(self) -> float:
        """Return a time offset, usually near midnight, on or near a bucket boundary or limit."""
        coarse = self.sometimes([-86_400, -7200, 3600, 10_800, 90_000], 0, chance=0.25)
        step = self.pick([0, 0, 0, 0, -120, 120, -300, 300, 600])
        return (
            coarse
            + step
            + self.pick(range(-10, 11, 5))
            + self.pick([0, 0, 1, 2.5, -1e-6, 1e-3])
        )

    def place(self) -> tuple:
        coords = (
            45 + self.pick(range(-3, 8)) / 1000,
            -33.75 + self.pick(range(-2, 4)) / 1000,
        )
        return self.sometimes(self.ODD_PLACES, coords)

    def name(self, prefix: str, count: int) -> str | None:
        """Return a random id, skewed so that about a third of the rows share the first id."""
        number = max(1, self.pick(range(-count // 2, count)))
        return self.sometimes(self.ODD_IDS, f"{prefix}{number}")

    def trip(self, seconds: float) -> dict:
        return trip(
            self.place(),
            self.place(),
            self.sometimes([0, -1, 180, 180.5, 1e6], self.pick([1, 2, 5, 5.5, 12, 30])),
            pickup_epoch=self.sometimes(
                [0], MIDNIGHT_MS + round(seconds * 1000), chance=0.02
            ),
            trip_distance=self.sometimes(
                [None, 0, 100, 100.5], self.pick([0.5, 1, 1.25, 2.75])
            ),
            fare_amount=self.sometimes([None, 0, -8, 90], self.pick([6, 7.5, 8, 9])),
        )

    def reading(self, seconds: float) -> dict:
        return {
            "start_epoch": MIDNIGHT_MS + round(seconds) * 1000,
            "condition": self.pick(self.CONDITIONS),
            "temperature": self.sometimes([None, -9999], self.pick([30.5, 41, 55.25])),
            "wind_speed": self.pick([0, 4.5, "Calm"]),
        }

    def payload(self, topic: str, seconds: float) -> str | None:
        sent_ms = MIDNIGHT_MS + round(seconds * 1000)
        fields = {
            "trip_topic": lambda: self.trip(seconds),
            "weather_topic": lambda: self.reading(seconds),
            "booking_topic": lambda: make_booking(self.name("B", 150), self.place()),
            "ping_topic": lambda: make_ping(
                self.name("D", 25),
                self.place(),
                self.pick([0, 0, 1, 1, 1, 2, None]),
                sent_ms,
            ),
            "surge_topic": lambda: make_pair(
                self.sometimes(self.ODD_CELLS, self.pick(self.CELLS)),
                self.name("B", 30),
                self.name("D", 6),
            ),
        }[topic]()
        field_name = self.pick(list(fields))
        mutations = [
            {**fields, field_name: self.pick(["12", True, None, 1.5])},
            {key.swapcase(): value for key, value in fields.items()},
            {
                "previous": {field_name: 7},
                **fields,
                "note": 'a "quoted" \\ text',
                "tags": [1],
            },
            {},
        ]
        text = json.dumps(
            self.sometimes(mutations, fields), ensure_ascii=self.pick([True, False])
        )
        malformed_at_end = [
            text[:-1] + end for end in ("", ', "a": "\\q"}', ', "a": {"b":}}')
        ]
        return self.sometimes([*self.MALFORMED, *malformed_at_end], text, chance=0.05)

    def topic(self, topic: str, size: int) -> list[tuple]:
        rows = []
        for i in range(size):
            seconds = self.seconds()
            event = (
                seconds,
                self.payload(topic, seconds),
                self.pick(["K1", "K2", "", None]),
            )
            for delivery in range(self.pick([1, 1, 1, 1, 2, 3])):
                arrival = seconds + self.sometimes(
                    [-1, 31, 4000, 90_000], 0.2, chance=0.3
                )
                rows.append(
                    make_record(
                        i * 10 + delivery, event[0], event[1], arrival, event[2]
                    )
                )
        self.random.shuffle(rows)
        return rows

    def trip_row(self) -> list[str | None]:
        lookback_seconds = self.pick([1, 2, 2, 3]) * 604_800
        pickup, dropoff, *numbers = exported(
            self.trip(self.seconds() - lookback_seconds)
        )
        times = (
            self.sometimes(self.ODD_TIMES, time, chance=0.04)
            for time in (pickup, dropoff)
        )
        return [
            *times,
            *(self.sometimes(self.ODD_NUMBERS, n, chance=0.03) for n in numbers),
        ]

    def weather_row(self) -> list[str | None]:
        day = self.pick(
            ["2024-03-10", "2024-03-11", "2024-03-18", "2024-02-30", "3/11/2024", None]
        )
        numbers = (
            self.sometimes(self.ODD_NUMBERS, "41.5", chance=0.4) for _ in range(4)
        )
        return [day, self.pick(self.CLOCKS), *numbers, self.pick(self.CONDITIONS)]

    def trip_line(self) -> str:
        fields = ["a", " b ", "", '""', '"x, y"', '"say ""hi"", ok"', "é\\", '","']
        line = ",".join(
            self.pick(fields) for _ in range(self.pick([1, 10, 11, 11, 11, 12]))
        )
        return self.sometimes(["", "  ", ",".join(TRIP_COLUMNS)], line)

    def replay_line(self) -> tuple[str, str]:
        topic_by_dataset = {
            "trips": "trip_topic",
            "booking-requests": "booking_topic",
            "driver-ping": "ping_topic",
            "weather": "weather_topic",
            "unknown": "trip_topic",
        }
        dataset = self.pick(list(topic_by_dataset))
        text = self.payload(topic_by_dataset[dataset], self.seconds()) or ""
        return dataset, self.pick(["", "", " "]) + text + self.pick(
            ["", "", " \t", "\r"]
        )


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables with nulls, duplicates, hot keys, ties and boundary values."""
    generator = _EdgeCaseGenerator(seed)
    return write_data(
        data_dir,
        **{topic.name: generator.topic(topic.name, 500) for topic in ALL_TOPICS},
        trip_csv=[generator.trip_row() for _ in range(400)] * 2
        + [TRIP_COLUMNS, [None] * 11],
        weather_csv=[generator.weather_row() for _ in range(200)],
        trip_lines=[
            (n * 3, f"trips_{n % 2}.csv", generator.trip_line()) for n in range(200)
        ],
        replay_lines=[(n * n, *generator.replay_line()) for n in reversed(range(400))],
    )
