"""Decode and validate the JSON payload in `msg_value`, in both streaming and batch jobs."""

from collections.abc import Sequence
from functools import reduce
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from tonelake.feeds import Feed
from tonelake.functions.times import time_columns

_CORRUPT_RECORD_FIELD = StructField("_rejected_payload", StringType())

# By default Spark would read the strings "NaN" and "Infinity" as numbers.
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}


def _parse_payload(fields: Sequence[StructField]) -> Column:
    # The parser already replaces invalid UTF-8 with U+FFFD, so sanitizing first only adds overhead.
    return F.from_json(
        F.col("msg_value").cast("string"), StructType(list(fields)), _JSON_OPTIONS
    )


def _expand_to_columns(parsed_array: Column) -> Column:
    # A generator blocks predicate pushdown, so each payload is parsed exactly once. With
    # `parsed.*`, every downstream filter on a field would parse it again.
    return F.inline(parsed_array)


def _null_if_malformed(fields: Column) -> Column:
    """Return the parsed struct, or null if it is a partial result from malformed JSON."""
    corrupt_record = fields[_CORRUPT_RECORD_FIELD.name]
    return F.when(
        corrupt_record.isNull() | F.json_object_keys(corrupt_record).isNotNull(), fields
    )


def _fractional_field_names(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, FractionalType)
    ]


def _is_infinite(value: Column) -> Column:
    return F.abs(value) == inf


def decode(
    messages_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into one row: the `keep` columns, then payload fields in schema order.

    Keys are case-sensitive and unknown keys are ignored. A missing, mistyped or overflowing field
    becomes null without affecting the others. If the payload cannot be parsed, all fields are null.
    """
    finite_cols = {
        name: F.when(~_is_infinite(F.col(name)), F.col(name))
        for name in _fractional_field_names(schema)
    }
    parsed_array = F.transform(
        F.array(_parse_payload([*schema.fields, _CORRUPT_RECORD_FIELD])),
        _null_if_malformed,
    )
    return (
        messages_df.select(*keep, _expand_to_columns(parsed_array))
        .drop(_CORRUPT_RECORD_FIELD.name)
        .withColumns(finite_cols)
    )


def decode_fields(
    messages_df: DataFrame, feed: Feed, *names: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode the given fields (all by default), using the history tables' lowercase names."""
    fields = {field.name.lower(): field for field in feed.schema}
    names = names or tuple(fields)
    return decode(messages_df, StructType([fields[name] for name in names]), keep).toDF(
        *keep, *names
    )


def validate(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the payload fields and a `reason` column (see `rejection_reason`) from one parse."""
    parsed_df = messages_df.select(
        "msg_value",
        _expand_to_columns(F.array(_parse_payload([*schema, _CORRUPT_RECORD_FIELD]))),
    )
    reason = _classify_payload(
        F.struct(*schema.names, _CORRUPT_RECORD_FIELD.name), schema
    )
    return parsed_df.select(*schema.names, reason.alias("reason"))


def rejection_reason(schema: StructType) -> Column:
    """Return the reason a message fails schema validation, or null if it is valid.

    Reasons are checked in order: `empty` for a null or empty payload, `malformed` for anything but
    a complete JSON object, `bad_field` for a value that does not fit its declared type, and
    `no_time` for a `ts` that cannot be converted to an event time.
    """
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    parsed_array = F.array(_parse_payload([*non_string_fields, _CORRUPT_RECORD_FIELD]))
    return F.transform(parsed_array, lambda fields: _classify_payload(fields, schema))[
        0
    ]


def _classify_payload(fields: Column, schema: StructType) -> Column:
    is_corrupt = fields[_CORRUPT_RECORD_FIELD.name].isNotNull()
    overflow_checks = [
        _is_infinite(fields[name]) for name in _fractional_field_names(schema)
    ]
    is_missing_time = time_columns(fields["ts"])["event_time"].isNull()

    # Parsing without data fields checks syntax only. This second parse runs only for records that
    # are corrupt or have no event time.
    syntax_check = _parse_payload([_CORRUPT_RECORD_FIELD])
    is_malformed = (is_corrupt | is_missing_time) & (
        syntax_check.isNull() | syntax_check[_CORRUPT_RECORD_FIELD.name].isNotNull()
    )
    return (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(is_malformed, "malformed")
        .when(reduce(or_, overflow_checks, is_corrupt), "bad_field")
        .when(is_missing_time, "no_time")
    )
