"""Validated ingestion: write valid messages to their feed's table and quarantine invalid ones.

Each destination is a file sink with its own checkpoint. Both apply the same deterministic
validation to the same messages, so every message reaches exactly one destination, regardless of
restarts. This holds only if both have processed all messages, so validation cannot be enabled or
disabled for an existing feed.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tonelake.feeds import FEEDS, Feed
from tonelake.functions.payload import rejection_reason, validate
from tonelake.functions.times import arrival_date, with_event_time
from tonelake.sources.messages import MESSAGE_SCHEMA
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LandedTable
from tonelake.streaming.app import StreamApp, run_streams
from tonelake.streaming.ingest import landing_table


def quarantine_table(lake: Lake) -> LandedTable:
    """Return the table of rejected messages, kept intact with a `reason` for repair and replay."""
    schema = StructType.fromDDL(f"{MESSAGE_SCHEMA}, reason string, arrival_date date")
    return LandedTable(
        lake.spark, lake.path("bronze/quarantine"), schema, ["arrival_date"]
    )


def land_validated(app: StreamApp, feeds: Sequence[Feed] = FEEDS) -> None:
    """Ingest the feeds' valid messages and quarantine the rest until the queries end or fail."""

    def start_queries() -> Iterator[StreamingQuery]:
        yield from (_start_bronze_stream(app, feed) for feed in feeds)
        yield start_quarantine(app, feeds)

    for feed in feeds:
        app.keep_mode(f"bronze/{feed.topic}", "only sound messages")
    run_streams(start_queries())


def _start_bronze_stream(app: StreamApp, feed: Feed) -> StreamingQuery:
    table = landing_table(app.lake, feed)

    def build_writer(messages_df: DataFrame) -> DataStreamWriter:
        valid_df = validate(messages_df, feed.schema).filter(F.isnull("reason"))
        return table.sink(with_event_time(valid_df))

    return app.subscribe(f"bronze/{feed.topic}", [feed.topic], build_writer, table)


def start_quarantine(app: StreamApp, feeds: Sequence[Feed] = FEEDS) -> StreamingQuery:
    """Start a single query that quarantines the invalid messages from all the given feeds."""
    table = quarantine_table(app.lake)

    def build_writer(messages_df: DataFrame) -> DataStreamWriter:
        reasons = [
            F.when(F.col("topic") == f.topic, rejection_reason(f.schema)) for f in feeds
        ]
        invalid_df = messages_df.withColumn(
            "reason", F.explode(F.array_compact(F.array(*reasons)))
        )
        return table.sink(invalid_df.withColumn("arrival_date", arrival_date()))

    return app.subscribe(
        "bronze/quarantine", [feed.topic for feed in feeds], build_writer, table
    )
