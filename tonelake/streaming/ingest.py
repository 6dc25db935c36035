"""Ingest raw messages into append-only Parquet landing tables.

Every message is written exactly once. Nothing is filtered, deduplicated or dropped as late data;
rows without a valid event time go to the null partition.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tonelake.feeds import FEED_TOPICS, FEEDS, LISTENS, Feed
from tonelake.functions.payload import decode
from tonelake.functions.times import with_event_time
from tonelake.sources.messages import MESSAGE_SCHEMA, POSITION_COLUMNS
from tonelake.storage.lake import Lake
from tonelake.storage.landed import HOURLY_PARTITION_COLUMNS, LandedTable
from tonelake.streaming.app import EVERYTHING, StreamApp, run_streams

ACTIVITY_TABLE = "activity"


def landing_table(
    lake: Lake,
    feed: Feed,
    keep: Sequence[str] = (),
    partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
) -> LandedTable:
    """Return a feed's landing table, with the `keep` message columns before the payload fields."""
    path = lake.landing_path(feed.table)
    return LandedTable(
        lake.spark, path, _schema_with_message_columns(feed, keep), partition_by
    )


def start_landing(
    app: StreamApp,
    feed: Feed,
    keep: Sequence[str] = (),
    partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
) -> StreamingQuery:
    """Start ingesting one feed. If `partition_by` is empty, the output is unpartitioned."""
    table = landing_table(app.lake, feed, keep, partition_by)
    return _start_landing_stream(app, feed.topic, [feed.topic], feed, keep, table)


def land_feeds(
    app: StreamApp,
    feeds: Iterable[Feed] = FEEDS,
    partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
) -> None:
    """Ingest feeds concurrently, each with its own table and checkpoint, until they end or fail."""
    run_streams(start_landing(app, feed, partition_by=partition_by) for feed in feeds)


def activity_table(lake: Lake) -> LandedTable:
    """Return the unified table for all feeds, in which each row includes its message position."""
    return LandedTable(
        lake.spark,
        lake.landing_path(ACTIVITY_TABLE),
        _schema_with_message_columns(LISTENS, POSITION_COLUMNS),
    )


def start_unified_landing(app: StreamApp) -> StreamingQuery:
    """Start ingesting all feeds in a single stream.

    All feeds are decoded with the listens schema, a superset of the others with 64-bit IDs.
    """
    return _start_landing_stream(
        app,
        ACTIVITY_TABLE,
        FEED_TOPICS,
        LISTENS,
        POSITION_COLUMNS,
        activity_table(app.lake),
    )


def _schema_with_message_columns(feed: Feed, keep: Sequence[str]) -> StructType:
    message_schema = StructType.fromDDL(MESSAGE_SCHEMA)
    return StructType(
        [message_schema[name] for name in keep] + feed.landed_schema.fields
    )


def _start_landing_stream(
    app: StreamApp,
    name: str,
    topics: Sequence[str],
    feed: Feed,
    keep: Sequence[str],
    table: LandedTable,
) -> StreamingQuery:
    def build_writer(messages_df: DataFrame) -> DataStreamWriter:
        events_df = with_event_time(decode(messages_df, feed.schema, keep))
        return table.sink(events_df.withColumn("schema_version", F.lit(feed.version)))

    app.keep_mode(f"bronze/{name}", EVERYTHING)
    return app.subscribe(f"bronze/{name}", topics, build_writer, table)
