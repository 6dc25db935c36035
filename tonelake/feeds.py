"""Activity feed definitions: topics, payload schemas and table names."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Payload fields for each event type, in column order. All fields are nullable.
_REQUEST_FIELDS = """
    ts bigint, sessionId int, page string, auth string, method string, status int, level string,
    itemInSession int, city string, zip string, state string, userAgent string, lon double,
    lat double, userId int, lastName string, firstName string, gender string, registration bigint
"""
_LOGIN_FIELDS = """
    ts bigint, sessionId int, level string, itemInSession int, city string, zip string,
    state string, userAgent string, lon double, lat double, userId int, lastName string,
    firstName string, gender string, registration bigint, success boolean
"""
_LISTEN_FIELDS = """
    ts bigint, sessionId bigint, level string, itemInSession int, city string, zip string,
    state string, userAgent string, lon double, lat double, userId bigint, lastName string,
    firstName string, gender string, registration bigint, success boolean, artist string,
    song string, duration double, auth string, page string, method string, status int
"""
_COMPACT_LISTEN_FIELDS = """
    artist string, song string, duration float, ts bigint, sessionId bigint, auth string,
    level string, itemInSession bigint, city string, zip string, state string, userAgent string,
    lon float, lat float, userId bigint, lastName string, firstName string, gender string,
    registration bigint
"""
_TIME_FIELDS = "event_time timestamp, date string, hour int"

_WIDE_IDS = {"sessionId": LongType(), "userId": LongType()}
_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "float": FloatType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _parse_schema(ddl: str) -> StructType:
    """Parse a DDL schema. Unlike `StructType.fromDDL`, needs no session, so works at import time."""
    field_specs = (field.split() for field in ddl.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in field_specs]
    )


@dataclass(frozen=True)
class Feed:
    """An event type with its source topic, JSON payload schema and target table."""

    topic: str
    table: str
    schema: StructType
    version: int = 1

    @property
    def landed_schema(self) -> StructType:
        """The table schema: payload fields, `schema_version` (from version 2) and time columns."""
        extra_ddl = (
            _TIME_FIELDS if self.version == 1 else f"schema_version int, {_TIME_FIELDS}"
        )
        return StructType(self.schema.fields + _parse_schema(extra_ddl).fields)

    def evolved(self, ddl: str) -> "Feed":
        """Return the next feed version with fields added or retyped, e.g. `userId bigint`."""
        merged = {field.name: field for field in [*self.schema, *_parse_schema(ddl)]}
        return replace(
            self, schema=StructType(list(merged.values())), version=self.version + 1
        )

    @property
    def history_schema(self) -> StructType:
        """The normalised schema used by reports: lowercase column names and 64-bit IDs."""
        return StructType(
            [
                StructField(f.name.lower(), _WIDE_IDS.get(f.name, f.dataType))
                for f in self.schema
            ]
        )


# The page view table name is singular, unlike its topic, for compatibility with existing lakes.
PAGE_VIEWS = Feed("page_view_events", "page_view_event", _parse_schema(_REQUEST_FIELDS))
LISTENS = Feed("listen_events", "listen_events", _parse_schema(_LISTEN_FIELDS))
LOGINS = Feed("auth_events", "auth_events", _parse_schema(_LOGIN_FIELDS))
STATUS_CHANGES = Feed(
    "status_change_events", "status_change_events", _parse_schema(_REQUEST_FIELDS)
)

# The listen topic with a reduced schema, for live monitoring.
COMPACT_LISTENS = Feed(
    "listen_events", "listen_events_compact", _parse_schema(_COMPACT_LISTEN_FIELDS)
)

FEEDS = (PAGE_VIEWS, LISTENS, LOGINS, STATUS_CHANGES)
FEED_TOPICS = [feed.topic for feed in FEEDS]
