"""Reference implementations of the queries in DuckDB SQL, used by tests to verify Spark results.

Each file in `sql/` holds one SELECT over the raw tables and the shared CTEs below. The SQL
favours clear correctness over performance and shares no logic with the Spark code.
"""

import re
from importlib.resources import files

# Queries that produce the same result as another query and reuse its SQL definition.
SQL_DEFINITION_ALIASES = {
    "booking_ping_match_backfill": "booking_ping_match_stream",
    "congestion_stream": "congestion_totals",
    "surge_stream": "surge_counts",
    "surge_from_raw_stream": "surge_from_raw_backfill",
}

_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
_TRIP_NUMERIC_FIELDS = (
    "pickup_latitude pickup_longitude dropoff_latitude dropoff_longitude"
    " trip_distance fare_amount total_amount"
)


def _decode_payload_sql(table: str, **names_by_type: str) -> str:
    fields = []
    for sql_type, names in names_by_type.items():
        for name in names.split():
            value = f"try_cast(json_extract_string(doc, '$.{name}') AS {sql_type})"
            if sql_type in _JSON_TYPES:
                has_expected_type = (
                    f"json_type(doc, '$.{name}') IN ({_JSON_TYPES[sql_type]})"
                )
                value = f"CASE WHEN {has_expected_type} THEN {value} END"
            fields.append(f"{value} AS {name.lower()}")
    return f"SELECT *, {', '.join(fields)} FROM ({_records(table)})"


def _records(table: str) -> str:
    return f"""
        SELECT *, '{table}' AS topic, epoch_us(record_time) AS record_us,
            record_us // 1000 AS record_ts, epoch_us(arrival_time) // 1000 AS arrival_ts,
            epoch_ms(record_ts)::DATE AS record_day, epoch_ms(arrival_ts)::DATE AS arrival_day,
            (arrival_ts // 30000 + 1) * 30000 AS batch_ts,
            CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END
                AS doc
        FROM {table}"""


def _grid_index_sql(degrees: str, limit: int, bits: int) -> str:
    """Build SQL for a grid index along one axis, correcting rounding errors at cell boundaries."""
    width = f"({2 * limit}::DOUBLE / {2**bits})"
    estimate = f"floor(({degrees} + {limit}) / {width})"
    return f"least({estimate} - ({degrees} < {estimate} * {width} - {limit})::INT, {2**bits - 1})::BIGINT"


def _add_geohash_sql(relation: str, source_prefix: str, prefix: str = "") -> str:
    """Build SQL that adds a point's 7-character `tile`, its `geohash` and their grid indices."""
    latitude = f"{source_prefix}_latitude"
    longitude = f"{source_prefix}_longitude"
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    bits = [
        f"(({prefix}tile_{'xy'[n % 2]} >> {17 - (n + 1) // 2}) & 1) * {16 >> n % 5}"
        for n in range(35)
    ]
    digits = (" + ".join(bits[n : n + 5]) for n in range(0, 35, 5))
    tile = " || ".join(
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + {d}, 1)" for d in digits
    )
    return f"""
        SELECT *, {tile} AS {prefix}tile, left({prefix}tile, 6) AS {prefix}geohash,
            {prefix}tile_x >> 3 AS {prefix}cell_x, {prefix}tile_y >> 2 AS {prefix}cell_y
        FROM (
            SELECT *, {latitude} <> 0 OR {longitude} <> 0 AS {prefix}has_fix,
                {in_range} AND {prefix}has_fix AS {prefix}placed,
                CASE WHEN {in_range} THEN {_grid_index_sql(longitude, 180, 18)} END AS {prefix}tile_x,
                CASE WHEN {in_range} THEN {_grid_index_sql(latitude, 90, 17)} END AS {prefix}tile_y
            FROM ({relation}))"""


def _add_trip_columns_sql(relation: str) -> str:
    return f"""
        SELECT *, try(dropoff_epoch - pickup_epoch) AS duration_ms,
            (dropoff_epoch::DOUBLE - pickup_epoch) / 3600000 AS hours,
            dropoff_epoch > pickup_epoch AND pickup_has_fix AND dropoff_has_fix AS is_valid,
            duration_ms > 0 AND hours <= 3 AND trip_distance > 0 AND trip_distance <= 100
                AND pickup_placed AND dropoff_placed AS is_usable
        FROM ({_add_geohash_sql(_add_geohash_sql(relation, "pickup", "pickup_"), "dropoff", "dropoff_")})"""


def _parse_number_sql(text: str) -> str:
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} THEN try_cast(trim({text}) AS DOUBLE) END"


def _parse_epoch_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN epoch_ms({parsed}) END"


_TYPED_TRIP_EXPORT = f"""
    SELECT trip_csv AS raw, {_parse_epoch_sql("tpep_pickup_datetime")} AS pickup_epoch,
        {_parse_epoch_sql("tpep_dropoff_datetime")} AS dropoff_epoch,
        {", ".join(f"{_parse_number_sql(name)} AS {name}" for name in _TRIP_NUMERIC_FIELDS.split())}
    FROM trip_csv"""

_TYPED_WEATHER_EXPORT = rf"""
    SELECT weather_csv AS raw, try_cast(split_part(time_est, ':', 1) AS INT) AS clock_hour,
        CASE WHEN regexp_full_match(time_est, '\d\d?:\d\d .+') AND clock_hour BETWEEN 1 AND 12
            THEN {_parse_epoch_sql("(obs_date || ' 00:00:00')")} + 3600000 * (clock_hour % 12
                + CASE WHEN regexp_full_match(time_est, '\S+ [Aa][Mm]') THEN 0 ELSE 12 END)
        END AS start_epoch,
        {_parse_number_sql("temperature_f")} AS temperature, {_parse_number_sql("dew_point_f")} AS dew_point,
        {_parse_number_sql("humidity")} AS humidity, {_parse_number_sql("wind_speed_mph")} AS wind_speed,
        conditions AS condition
    FROM weather_csv"""

_SQL_FOLDER = files(__package__) / "sql"


def _pings_sql(table: str) -> str:
    decoded_sql = _decode_payload_sql(
        table,
        VARCHAR="driver_id",
        BIGINT="driver_last_ping driver_available",
        DOUBLE="driver_latitude driver_longitude",
    )
    return _add_geohash_sql(decoded_sql, "driver")


def _bookings_sql(table: str) -> str:
    decoded_sql = _decode_payload_sql(
        table,
        VARCHAR="booking_id",
        BIGINT="booking_time_epoch",
        DOUBLE="booking_latitude booking_longitude",
    )
    return _add_geohash_sql(decoded_sql, "booking")


def _replayed_records_sql(dataset: str) -> str:
    return f"""
        SELECT TIMESTAMP '2024-04-01' + to_seconds(send_second) AS record_time,
            record_time AS arrival_time, message_value AS payload
        FROM keyed_messages WHERE dataset = '{dataset}' AND status = 'sent'"""


# Listed in dependency order: each CTE may reference earlier ones.
SHARED_CTES = {
    "all_records": " UNION ALL ".join(
        _records(f"{topic}_topic")
        for topic in ("trip", "booking", "ping", "surge", "weather")
    ),
    "live_trips": _add_trip_columns_sql(
        _decode_payload_sql(
            "trip_topic",
            BIGINT="pickup_epoch dropoff_epoch",
            DOUBLE=_TRIP_NUMERIC_FIELDS,
        )
    ),
    "exported_trips": _add_trip_columns_sql(_TYPED_TRIP_EXPORT),
    "exported_weather": _TYPED_WEATHER_EXPORT,
    "live_pings": _pings_sql("ping_topic"),
    "live_bookings": _bookings_sql("booking_topic"),
    "keyed_messages": (_SQL_FOLDER / "replay_keyed_messages.sql").read_text(
        encoding="utf-8"
    ),
    "sent_pings": _replayed_records_sql("driver-ping"),
    "sent_bookings": _replayed_records_sql("booking-requests"),
    "replayed_pings": _pings_sql("sent_pings"),
    "replayed_bookings": _bookings_sql("sent_bookings"),
    "live_weather": _decode_payload_sql(
        "weather_topic",
        VARCHAR="condition",
        DOUBLE="dew_point humidity temperature wind_speed",
    ),
    "live_pairs": f"""
        SELECT *, booking_geohash AS geohash, (record_ts // 10000 + 1) * 10000 AS reporting_ts
        FROM ({_decode_payload_sql("surge_topic", VARCHAR="BOOKING_GEOHASH BOOKING_ID DRIVER_ID")})""",
    "cell_surge": """
        SELECT reporting_ts, geohash, count(DISTINCT booking_id) AS num_requests,
            count(DISTINCT driver_id) AS num_drivers
        FROM live_pairs WHERE geohash IS NOT NULL GROUP BY ALL""",
    "hourly_weather": """
        SELECT record_ts // 3600000 AS hour, condition, temperature, wind_speed
        FROM live_weather WHERE condition IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY hour)""",
    "free_sightings": """
        SELECT * FROM live_pings WHERE placed AND driver_id IS NOT NULL AND driver_available = 1""",
    "ping_steps": """
        SELECT *, lag(record_id) OVER track AS previous_record_id,
            lag(driver_available) OVER track AS previous_available,
            driver_last_ping - lag(driver_last_ping) OVER track AS elapsed_ms,
            12742000 * asin(sqrt(least(1,
                sin(radians(driver_latitude - lag(driver_latitude) OVER track) / 2) ^ 2
                + cos(radians(driver_latitude)) * cos(radians(lag(driver_latitude) OVER track))
                * sin(radians(driver_longitude - lag(driver_longitude) OVER track) / 2) ^ 2
            ))) AS distance_m
        FROM live_pings WHERE placed AND driver_id IS NOT NULL AND driver_last_ping IS NOT NULL
        WINDOW track AS (PARTITION BY driver_id ORDER BY driver_last_ping, record_id)""",
    "lagged_records": """
        SELECT topic, arrival_day, greatest(0, frontier - record_ts) AS lag_ms
        FROM all_records JOIN (
            SELECT topic, batch_ts, max(max(record_ts)) OVER (
                PARTITION BY topic ORDER BY batch_ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS frontier
            FROM all_records GROUP BY topic, batch_ts
        ) USING (topic, batch_ts)""",
}


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a SELECT depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, cte_sql in reversed(SHARED_CTES.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({cte_sql})")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM (\n{query})"
        if required_ctes
        else query
    )


def sql_definitions() -> dict[str, str]:
    """Return complete SQL statements by query name. They expect views named after the tables."""
    statements = {
        path.name.removesuffix(".sql"): prepend_shared_ctes(
            path.read_text(encoding="utf-8")
        )
        for path in _SQL_FOLDER.iterdir()
    }
    statements |= {
        alias: statements[target] for alias, target in SQL_DEFINITION_ALIASES.items()
    }
    return dict(sorted(statements.items()))
