"""Repair quarantined messages whose values can be unambiguously coerced to the schema's types."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructType

from tonelake.feeds import FEEDS, LISTENS, Feed
from tonelake.functions.numbers import truncating_div
from tonelake.functions.payload import decode, decode_fields, rejection_reason
from tonelake.functions.times import WEEK_MS, arrival_ms
from tonelake.operators.rows import union_all
from tonelake.sources.messages import POSITION_COLUMNS
from tonelake.streaming.app import StreamApp, run_streams
from tonelake.streaming.quarantine import quarantine_table, start_quarantine

# Accepted literal format for each data type, whether the value is quoted or unquoted.
_LITERAL_PATTERNS = {
    IntegerType(): r"-?\d+",
    LongType(): r"-?\d+",
    DoubleType(): r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?",
    BooleanType(): r"true|false",
}
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,3})?Z"


def _is_blank(name: str) -> Column:
    return F.isnull(name) | (F.col(name) == "")


def _value_if_matches(name: str, pattern: str) -> Column:
    return F.when(F.col(name).rlike(rf"\A(?:{pattern})\z"), F.col(name))


def _event_ms() -> Column:
    """Parse `ts` as epoch milliseconds from a number or an ISO 8601 UTC timestamp.

    A number is treated as microseconds if that puts it within a week of the arrival time.
    """
    numeric_ts = (
        _value_if_matches("ts", _LITERAL_PATTERNS[DoubleType()])
        .try_cast("decimal(38, 9)")
        .try_cast("long")
    )
    rescaled_ms = truncating_div(numeric_ts, 1000)
    is_microseconds = rescaled_ms.between(
        arrival_ms() - WEEK_MS, arrival_ms() + WEEK_MS
    )
    iso_ms = F.unix_millis(_value_if_matches("ts", _ISO_TIME).try_cast("timestamp"))
    return F.coalesce(F.when(is_microseconds, rescaled_ms), numeric_ts, iso_ms)


def repair_messages(quarantined: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's repairable messages, each with a new `msg_value` that passes validation.

    Quoted numbers and booleans are cast to their declared types, empty strings in those fields
    become null, and `ts` is normalised to integer milliseconds. Messages with any other error are
    excluded. The new payload contains only the fields declared in the schema.
    """
    string_schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in feed.schema.names)
    )
    decoded = decode(
        quarantined.filter(F.col("topic") == feed.topic),
        string_schema,
        quarantined.columns,
    )
    casts = {
        field.name: _value_if_matches(
            field.name, _LITERAL_PATTERNS[field.dataType]
        ).try_cast(field.dataType)
        for field in feed.schema
        if field.dataType in _LITERAL_PATTERNS
    } | {"ts": _event_ms()}
    cast_checks = [value.isNotNull() | _is_blank(name) for name, value in casts.items()]
    payload = F.to_json(F.struct(*feed.schema.names)).cast("binary")
    coerced = decoded.filter(reduce(and_, cast_checks)).withColumns(casts)
    messages = coerced.withColumn("msg_value", payload).select(quarantined.columns)
    return messages.filter(rejection_reason(feed.schema).isNull())


def repair_quarantined_messages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine invalid messages, then repair and return those that can be safely coerced.

    Repaired messages are stored in full so they can be replayed. The result contains each message's
    position, its original rejection `reason` and its main fields as decoded after the repair.
    """
    app = StreamApp.replaying(spark, data_dir, lake_root)
    run_streams([start_quarantine(app)])
    quarantined = quarantine_table(app.lake).read()
    repaired = union_all(repair_messages(quarantined, feed) for feed in FEEDS)
    published = app.lake.publish("repaired_messages", repaired, ["arrival_date"])
    fields = ["ts", "sessionid", "userid", "status", "success", "duration"]
    return decode_fields(
        published, LISTENS, *fields, keep=[*POSITION_COLUMNS, "reason"]
    )
