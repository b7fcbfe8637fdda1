"""Expressions for parsing and validating JSON message payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.columns import expand_struct_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
# No JSON number, literal, object or array starts with this letter.
_STRING_TAG = "s"
# Spark copies a payload into this field on a type mismatch or a syntax error.
_CORRUPT_RECORD_COLUMN = "_suspect"
_CORRUPT_RECORD_JSON_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_fields(payload: str, schema: str) -> Column:
    """Parse a well-formed payload with the schema. A type mismatch nulls only that field."""
    return F.from_json(payload, schema, _STRICT_JSON_OPTIONS)


def is_malformed(payload: str) -> Column:
    """Check whether the payload is null or is not a single JSON object."""
    # With no data fields in the schema, only a syntax error can mark the record as corrupt.
    parsed = F.from_json(
        payload, f"{_CORRUPT_RECORD_COLUMN} string", _CORRUPT_RECORD_JSON_OPTIONS
    )
    return ~parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN))
    )


def with_parsed_fields(df: DataFrame, payload: str, schema: str) -> DataFrame:
    """Add the schema's fields and a `malformed` flag. All fields of a malformed payload are null.

    Spark keeps the fields parsed before a syntax error, and flags syntax errors and type
    mismatches the same way. Only flagged payloads are parsed again to distinguish the two.
    """
    parsed = df.withColumn(
        "_parsed",
        F.from_json(
            payload,
            f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
            _CORRUPT_RECORD_JSON_OPTIONS,
        ),
    )
    fields = F.col("_parsed")
    is_corrupt = fields.isNull() | fields[_CORRUPT_RECORD_COLUMN].isNotNull()
    output_fields = fields.withField("malformed", F.lit(False)).dropFields(
        _CORRUPT_RECORD_COLUMN
    )
    validated = expand_struct_once(
        F.when(~(is_corrupt & is_malformed(payload)), output_fields)
    )
    return parsed.select(*df.columns, validated).withColumn(
        "malformed", F.isnull("malformed")
    )


def with_json_members(df: DataFrame, payload: str) -> DataFrame:
    """Add `members`: a string map of the top-level members, or null if the payload is malformed.

    Duplicate keys keep their last value. `1` and `"1"` are indistinguishable once read as strings,
    so every JSON string, including keys, is prefixed with a tag before parsing. `json_type`
    reads the tag and `strip_string_tag` removes it.
    """
    tagged_payload = F.regexp_replace(
        payload, _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1'
    )
    members = F.from_json(tagged_payload, "map<string, string>", _STRICT_JSON_OPTIONS)
    parsed = F.when(~is_malformed(payload), members).alias("members")
    deduplicated_members = F.expr(
        """
        IF(size(array_distinct(map_keys(members))) = size(members), members,
           map_from_entries(filter(map_entries(members), (member, i) ->
               NOT array_contains(slice(map_keys(members), i + 2, size(members)), member.key))))"""
    )
    return df.select("*", expand_struct_once(F.struct(parsed))).withColumn(
        "members", deduplicated_members
    )


def strip_string_tag(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_TAG) + 1))


def json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )
