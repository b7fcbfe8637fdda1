"""Tests for column expressions using hand-picked and random inputs."""

import hashlib
import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from hailgrid.functions import clock, geo, parsing, payloads
from hailgrid.functions.columns import hash_to_unit_interval
from hailgrid.functions.trips import is_valid, total_hours
from hailgrid.operators.spatial import explode_neighbours
from tests.brute_force import encode_geohash_by_bisection


def evaluate(spark, column, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def assert_maps(spark, column, schema, cases):
    assert dict(zip(cases, evaluate(spark, column, schema, cases))) == cases


def test_geohash_handles_known_and_invalid_coordinates(spark):
    cases = {
        (57.64911, 10.40744): "u4pruy",
        (42.605, -5.603): "ezs42s",
        (45.0, -33.75): "g20000",
        (-0.0, 0.0): "s00000",
        (-5e-324, -5e-324): "7zzzzz",
        (90.0, 180.0): "zzzzzz",
        (-90.0, -180.0): "000000",
        (None, 1.0): None,
        (90.0001, 0.0): None,
        (0.0, 1e300): None,
        (math.nan, 0.0): None,
    }
    assert_maps(spark, geo.geohash("lat", "lon"), "lat double, lon double", cases)


@pytest.mark.parametrize("precision", [1, 6, 7, 12])
def test_geohash_matches_bisection_at_and_near_cell_boundaries(spark, precision):
    rng = random.Random(precision)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    for _ in range(500):
        boundary = tuple(
            rng.randrange(1, 2**15) * limit / 2**14 - limit for limit in (90, 180)
        )
        points.append(boundary)
        points += [
            tuple(math.nextafter(v, direction) for v in boundary)
            for direction in (-math.inf, math.inf)
        ]
    actual = evaluate(
        spark, geo.geohash("lat", "lon", precision), "lat double, lon double", points
    )
    assert actual == [
        encode_geohash_by_bisection(*point, precision) for point in points
    ]


@pytest.mark.parametrize("precision", [6, 7])
def test_geohash_to_cell_id_matches_point_to_cell_id(spark, precision):
    random_coord_exprs = ("rand(1) * 180 - 90 AS lat", "rand(99) * 360 - 180 AS lon")
    points_df = spark.range(2000).selectExpr(*random_coord_exprs)
    encoded_df = points_df.withColumn("text", geo.geohash("lat", "lon", precision))
    ids_match = geo.geohash_to_cell_id("text", precision) == geo.point_to_cell_id(
        "lat", "lon", precision
    )
    assert encoded_df.filter(ids_match).count() == 2000


def test_neighbours_cross_prefixes_and_antimeridian_but_not_poles(spark):
    geohashes = ["g20000", "epzzzz", "g0pbpb", "g20004", "zzzzzz", "bpbpbp", "pbpbpb"]
    cells_df = spark.createDataFrame(
        [(geohash,) for geohash in geohashes], "name string"
    )
    cells_df = cells_df.withColumn("cell", geo.geohash_to_cell_id("name"))
    neighbours_df = explode_neighbours(cells_df, "cell")
    adjacent_df = neighbours_df.join(
        cells_df.toDF("other", "neighbour"), "neighbour"
    ).filter("name < other")
    assert {(row.name, row.other) for row in adjacent_df.collect()} == {
        ("epzzzz", "g0pbpb"),
        ("epzzzz", "g20000"),
        ("g0pbpb", "g20000"),
        ("bpbpbp", "zzzzzz"),
    }
    assert neighbours_df.filter("name = 'zzzzzz'").count() == 6


def test_distance_handles_antimeridian_antipodes_identical_points_and_nulls(spark):
    cases = {
        (0.0, 179.5, 0.0, -179.5): 111_195,
        (45.0, 10.0, -45.0, -170.0): 20_015_087,
        (45.0, 10.0, 45.0, 10.0): 0,
        (45.0, 10.0, None, 10.0): None,
    }
    distance = geo.round_to_metres(geo.distance_m("a", "b", "c", "d"))
    assert_maps(spark, distance, "a double, b double, c double, d double", cases)


def test_boundary_timestamp_starts_new_bucket(spark):
    cases = {10_000: 15_000, 14_999: 15_000, 9_999: 10_000, -3_000: 0}
    assert_maps(spark, clock.bucket_end("t", 5_000), "t bigint", cases)


def test_calendar_fields_are_utc(spark):
    fields = F.struct(clock.utc_date("t"), clock.weekday("t"), clock.hour_of_day("t"))
    monday = clock.midnight_ms(date(2024, 3, 11))
    cases = {
        monday: (date(2024, 3, 11), 1, 0),
        monday - 1: (date(2024, 3, 10), 7, 23),
        -1: (date(1969, 12, 31), 3, 23),
    }
    assert_maps(spark, fields, "t bigint", cases)


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = {" 2.5 ": 2.5, ".50": 0.5, "+3.": 3.0, "-1E2": -100.0, "-9999": -9999.0}
    invalid = [
        "",
        "N/A",
        "-",
        ".",
        "1,5",
        "64%",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1\n",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_maps(spark, parsing.parse_number(F.col("text")), "text string", cases)


def test_parse_epoch_ms_requires_valid_timestamp_in_exact_format(spark):
    # The first timestamp falls in a DST gap in the session time zone.
    valid = {"2024-03-10 02:30:00": 1_710_037_800_000, "1970-01-01 00:00:01": 1_000}
    invalid = [
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00",
        "2024-3-1 10:00:00",
        " 2024-03-01 10:00:00",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_maps(spark, parsing.parse_epoch_ms(F.col("text")), "text string", cases)


def test_parse_clock_hour_handles_12_hour_format(spark):
    valid = {
        "12:51 AM": 0,
        "12:51 PM": 12,
        "1:51 pm": 13,
        "07:47 am": 7,
        "7:47 a.m.": 19,
    }
    cases = valid | dict.fromkeys(
        ["7:47", "noon", "0:30 AM", "13:00 PM", "7:4 AM", None]
    )
    assert_maps(spark, parsing.parse_clock_hour(F.col("text")), "text string", cases)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    # Synthetic payloads, some deliberately malformed.
    cases = {
        '{"n": 1, "x": 2, "s": "a"}': (1, 2.0, "a", False),
        '{"n": 1.0, "x": "2.5", "s": 7}': (None, None, "7", False),
        '{"n": {"x": 1}, "x": "NaN", "s": true}': (None, None, "true", False),
        '{"N": 1, "inner": {"n": 2}, "x": 3}': (None, 3.0, None, False),
        "{}": (None, None, None, False),
    }
    cases |= dict.fromkeys(
        ['{"n": 1, "x": 2', '[{"n": 1}]', "42", "", None], (None,) * 3 + (True,)
    )
    df = spark.createDataFrame([(payload,) for payload in cases], "payload string")
    parsed_rows = payloads.with_parsed_fields(
        df, "payload", "n bigint, x double, s string"
    ).collect()
    assert {row[0]: row[1:] for row in parsed_rows} == cases


def test_malformed_payload_detection_matches_strict_json_parser(spark):
    # Mutate a synthetic payload at each character position.
    valid_payload = (
        '{"n": 1, "s": {"a": "b"}, "x": "9", "other": ["c\\n", {"d": null}], "t": "e"}'
    )
    mutated_payloads = {
        valid_payload[:position] + inserted + valid_payload[position + num_deleted :]
        for position in range(len(valid_payload))
        for inserted in ("", "\\q", '"', ":", ",", "[", "{", "x")
        for num_deleted in (0, 1)
    }

    def is_malformed(text: str) -> bool:
        try:
            return not isinstance(json.JSONDecoder().raw_decode(text)[0], dict)
        except ValueError:
            return True

    df = spark.createDataFrame([(text,) for text in mutated_payloads], "payload string")
    parsed_df = payloads.with_parsed_fields(
        df, "payload", "n bigint, x double, s string, t string"
    )
    for row in payloads.with_json_members(parsed_df, "payload").collect():
        assert (
            row.malformed == (row.members is None) == is_malformed(row.payload)
        ), row.payload
        assert not row.malformed or (row.n, row.x, row.s, row.t) == (None,) * 4


def test_json_members_preserve_types_and_keep_last_duplicate_key(spark):
    long_note = '\\"' * 20_000
    payload = (
        '{"a": 1, "b": "1", "c": "true", "d": false, "e": null, "f": {"g": 1, "g": 2},'
        f' "h": ["{{"], "i\\"j": -1e3, "note": "{long_note}", "a": "again"}}'
    )
    df = payloads.with_json_members(
        spark.createDataFrame([(payload,)], "payload string"), "payload"
    )
    members_df = df.select(F.explode("members")).select(
        payloads.strip_string_tag(F.col("key")), payloads.json_type(F.col("value"))
    )
    assert sorted(map(tuple, members_df.collect())) == [
        ("a", "string"),
        ("b", "string"),
        ("c", "string"),
        ("d", "boolean"),
        ("e", "null"),
        ("f", "object"),
        ("h", "array"),
        ('i"j', "number"),
        ("note", "string"),
    ]


def test_valid_trip_requires_positive_duration_and_nonzero_coordinate_at_each_end(
    spark,
):
    dropoff_cases = {
        (0.0, 1.0): True,
        (None, 1.0): True,
        (0.0, -0.0): False,
        (None, 0.0): False,
    }
    cases = {
        (0, 1, 1.0, 1.0, *dropoff): valid for dropoff, valid in dropoff_cases.items()
    }
    cases |= {(1, 1, 1.0, 1.0, 1.0, 1.0): False, (None, 1, 1.0, 1.0, 1.0, 1.0): False}
    schema = (
        "pickup_epoch bigint, dropoff_epoch bigint, pickup_latitude double,"
        " pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    )
    assert_maps(spark, is_valid().eqNullSafe(True), schema, cases)


def test_summed_duration_does_not_overflow(spark):
    trips_df = spark.range(4).selectExpr(
        f"{-(2**62)} AS pickup_epoch", f"{2**62} AS dropoff_epoch"
    )
    assert trips_df.agg(total_hours()).first()[0] == 2**65 / 3_600_000


def test_hash_to_unit_interval_uses_sha256_prefix(spark):
    cases = {
        key: int.from_bytes(hashlib.sha256(key.encode()).digest()[:4]) / 2**32
        for key in ("D1", "D1 ", "", "Ｄ1")
    }
    assert_maps(spark, hash_to_unit_interval("key"), "key string", cases)
