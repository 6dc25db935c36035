"""Date and time helpers for epoch milliseconds.

All calculations use integer arithmetic in UTC, so results do not depend on the session time zone.
Device clocks can report arbitrary values; out-of-range timestamps return null instead of raising.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.functions.numbers import (
    ColumnOrName,
    as_column,
    floor_div,
    truncating_div,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The first millisecond of year 1 and the last of year 9999.
MIN_CALENDAR_MS = -62_135_596_800_000
MAX_CALENDAR_MS = 253_402_300_799_999

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def is_valid_time(ms: ColumnOrName = "ts") -> Column:
    """Check whether a timestamp falls in the years 1970 to 9999, the range that reports accept."""
    return as_column(ms).between(0, MAX_CALENDAR_MS)


def utc_date(ms: ColumnOrName = "ts") -> Column:
    """Return the UTC date of a timestamp, or null if the timestamp is invalid."""
    return F.date_from_unix_date(
        F.when(is_valid_time(ms), truncating_div(ms, DAY_MS)).cast("int")
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def period_start(ms: ColumnOrName, period_ms: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period, such as the hour."""
    return F.timestamp_millis(floor_div(ms, period_ms) * period_ms)


def arrival_ms() -> Column:
    """Return the time the broker received a message, in whole epoch milliseconds."""
    return F.unix_millis("broker_time")


def arrival_date() -> Column:
    """Return the UTC date on which the broker received a message."""
    return F.date_from_unix_date(floor_div(arrival_ms(), DAY_MS).cast("int"))


def is_near_arrival(tolerance_ms: int) -> Column:
    """Check whether `ts` is within `tolerance_ms` before or after the message's arrival time.

    Unlike a watermark, this staleness check does not depend on how messages are batched.
    """
    return F.col("ts").between(arrival_ms() - tolerance_ms, arrival_ms() + tolerance_ms)


def time_columns(ms: ColumnOrName = "ts") -> dict[str, Column]:
    """Build `event_time` (truncated toward zero to seconds), `date` (a string) and `hour`."""
    in_range = as_column(ms).between(MIN_CALENDAR_MS, MAX_CALENDAR_MS)
    seconds = F.when(in_range, truncating_div(ms, SECOND_MS))
    return {
        "event_time": F.timestamp_seconds(seconds),
        "date": F.date_from_unix_date(floor_div(seconds, 86_400).cast("int")).cast(
            "string"
        ),
        "hour": truncating_div(F.pmod(seconds, F.lit(86_400)), 3600).cast("int"),
    }


def with_event_time(events_df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Append `event_time`, `date` and `hour`; all are null for a time outside years 1 to 9999."""
    return events_df.withColumns(time_columns(ts_col))
