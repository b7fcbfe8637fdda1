"""Read trip and weather CSV exports as strings, split raw lines and parse typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR
from hailgrid.functions.columns import expand_struct_once
from hailgrid.functions.parsing import parse_epoch_ms, parse_hour_start, parse_number
from hailgrid.functions.trips import DROPOFF, PICKUP

# The columns of a trip export, in file order.
TRIP_TIMES = {
    "tpep_pickup_datetime": "pickup_epoch",
    "tpep_dropoff_datetime": "dropoff_epoch",
}
TRIP_COORDINATES = (*PICKUP, *DROPOFF)
TRIP_AMOUNTS = ("trip_distance", "fare_amount", "total_amount")
TRIP_COLUMNS = (
    *TRIP_TIMES,
    *TRIP_COORDINATES,
    *TRIP_AMOUNTS,
    "passenger_count",
    "remarks",
)

# Maps weather export headers to internal column names.
WEATHER_HEADERS = {
    "date": "obs_date",
    "TimeEST": "time_est",
    "TemperatureF": "temperature_f",
    "Dew PointF": "dew_point_f",
    "Humidity": "humidity",
    "Wind SpeedMPH": "wind_speed_mph",
    "Conditions": "conditions",
}
WEATHER_MEASUREMENTS = {
    "temperature_f": "temperature",
    "dew_point_f": "dew_point",
    "humidity": "humidity",
    "wind_speed_mph": "wind_speed",
}

# Matches a quoted or unquoted field and its trailing comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_trip_export(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read the nine trip columns that jobs use as strings, selected by header name."""
    columns = (*TRIP_TIMES, *TRIP_COORDINATES, *TRIP_AMOUNTS)
    return _read_export(spark, path, file_format, {name: name for name in columns})


def read_weather_export(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read the seven weather columns that jobs use as strings, selected by header name."""
    return _read_export(spark, path, file_format, WEATHER_HEADERS)


def _read_export(
    spark: SparkSession, path: str, file_format: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Read CSV files that share a header, or an equivalent table in another format."""
    if file_format != "csv":
        return spark.read.format(file_format).load(path).select(*column_map.values())
    # Without enforceSchema=False, a file with a different column order is silently misread.
    df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return df.select(
        *(F.col(f"`{header}`").alias(name) for header, name in column_map.items())
    )


def split_trip_lines(lines: DataFrame) -> DataFrame:
    """Split `line_text` into the export's string columns, skipping blank lines and headers.

    `malformed` flags lines with too few or too many fields. Splitting uses a regex because
    Spark's CSV parser fails the whole task on a line that exceeds its column limit.
    """
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    unquoted = F.transform(
        fields,
        lambda field: F.when(
            field.like('"%"'),
            F.replace(
                F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
            ),
        ).otherwise(field),
    )
    return (
        lines.filter(F.trim("line_text") != "")
        .select("file_name", expand_struct_once(F.struct(unquoted.alias("fields"))))
        .filter(F.col("fields")[0] != TRIP_COLUMNS[0])
        .selectExpr(
            "file_name",
            *(
                f"nullif(get(fields, {i}), '') AS {name}"
                for i, name in enumerate(TRIP_COLUMNS)
            ),
            f"size(fields) != {len(TRIP_COLUMNS)} AS malformed",
        )
    )


def parse_trip_export(raw_df: DataFrame, amount_type: str = "double") -> DataFrame:
    """Parse each row into a typed trip. Invalid values become null without affecting the rest."""
    distance, *fares = (
        parse_number(F.col(c), amount_type).alias(c) for c in TRIP_AMOUNTS
    )
    filter_fields = F.struct(
        *(
            parse_epoch_ms(F.col(source)).alias(target)
            for source, target in TRIP_TIMES.items()
        ),
        *(parse_number(F.col(name)).alias(name) for name in TRIP_COORDINATES),
        distance,
    )
    # Few jobs need the fares, so keep them outside the struct to allow column pruning.
    return raw_df.select(expand_struct_once(filter_fields), *fares).select(
        *TRIP_TIMES.values(), *TRIP_COORDINATES, *TRIP_AMOUNTS
    )


def parse_weather_export(raw_df: DataFrame) -> DataFrame:
    """Parse each row into a typed hourly reading. `end_epoch` is the hour's last millisecond."""
    hour_start = parse_hour_start(F.col("obs_date"), F.col("time_est"))
    return raw_df.withColumn("start_epoch", hour_start).select(
        "start_epoch",
        (F.col("start_epoch") + (HOUR - 1)).alias("end_epoch"),
        *(
            parse_number(F.col(source), "float").alias(target)
            for source, target in WEATHER_MEASUREMENTS.items()
        ),
        F.col("conditions").alias("condition"),
    )
