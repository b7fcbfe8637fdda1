"""Tests that all payload readers classify the same records as malformed."""

import json

from hailgrid.queries import quality, streams
from tests.building import make_record, trip, write_data
from tests.comparing import collect_sorted_rows


def test_json_syntax_error_invalidates_preceding_valid_fields(spark, tmp_path):
    # Synthetic payloads with deliberately malformed JSON.
    malformed_trip = json.dumps(trip()).replace("9.5}", '"9\\q}')
    malformed_pair = '{"BOOKING_GEOHASH":"g20000","BOOKING_ID":"B1","DRIVER_ID":{"a":}}'
    data_dir = write_data(
        tmp_path,
        trip_topic=[
            make_record(1, 0, malformed_trip),
            make_record(2, 0, trip(total_amount="9")),
        ],
        surge_topic=[make_record(1, 0, malformed_pair)],
        weather_topic=[make_record(1, 0, '{"condition": "Rain", "humidity": "\\q"}')],
    )

    def run_query(query, *columns: str) -> list[tuple]:
        return collect_sorted_rows(query(spark, data_dir).select(*columns))

    decoded = run_query(
        quality.trip_payload_decode, "record_id", "malformed", "trip_distance"
    )
    assert decoded == [(1, True, None), (2, False, 1.0)]
    assert run_query(quality.trip_reject_report, "outcome") == [
        ("kept",),
        ("malformed",),
    ]
    assert run_query(streams.surge_stream, "geohash", "num_requests") == [(None, 0)]
    assert run_query(streams.weather_stream, "condition") == [(None,)]
    audited_fields = {
        name for (name,) in run_query(quality.topic_field_audit, "field_name")
    }
    assert "total_amount" in audited_fields and not audited_fields & {
        "BOOKING_ID",
        "condition",
    }
