"""Jobs that land recorded messages and read the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import FEEDS, LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, Feed
from tonelake.operators.rows import union_all
from tonelake.sources.messages import POSITION_COLUMNS
from tonelake.storage.lake import Lake
from tonelake.streaming.app import StreamApp, run_streams
from tonelake.streaming.ingest import (
    activity_table,
    land_feeds,
    landing_table,
    start_unified_landing,
)
from tonelake.streaming.quarantine import land_validated, quarantine_table


def land_recorded_messages(
    spark: SparkSession, data_dir: str, lake_root: str | None, *feeds: Feed
) -> Lake:
    """Stream the recorded messages of the given feeds into a lake, and return the lake."""
    app = StreamApp.replaying(spark, data_dir, lake_root)
    land_feeds(app, feeds)
    return app.lake


def all_landed_events(lake: Lake) -> DataFrame:
    """Return the union of the four landed tables, with a `topic` column added."""
    return union_all(
        lake.landed(f).read().withColumn("topic", F.lit(f.topic)) for f in FEEDS
    )


def ingest_status_change_events(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land subscription changes partitioned by date and hour, and return the table."""
    return (
        land_recorded_messages(spark, data_dir, lake_root, STATUS_CHANGES)
        .landed(STATUS_CHANGES)
        .read()
    )


def ingest_page_view_events(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land page views partitioned by date and hour, and return the table."""
    return (
        land_recorded_messages(spark, data_dir, lake_root, PAGE_VIEWS)
        .landed(PAGE_VIEWS)
        .read()
    )


def ingest_auth_events(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land login attempts partitioned by date and hour, and return the table."""
    return (
        land_recorded_messages(spark, data_dir, lake_root, LOGINS).landed(LOGINS).read()
    )


def ingest_listen_events(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land song plays partitioned by date and hour, and return the table."""
    return (
        land_recorded_messages(spark, data_dir, lake_root, LISTENS)
        .landed(LISTENS)
        .read()
    )


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land all four feeds concurrently, and count the rows and sessions in each partition."""
    events = all_landed_events(
        land_recorded_messages(spark, data_dir, lake_root, *FEEDS)
    )
    return events.groupBy("topic", "date", "hour").agg(
        F.count("*").alias("n_rows"), F.count_distinct("sessionId").alias("n_sessions")
    )


def ingest_status_changes_flat(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land subscription changes in an unpartitioned table, with date and hour as data columns.

    This feed is low-volume, so hourly partitions would hold only a few rows each.
    """
    app = StreamApp.replaying(spark, data_dir, lake_root)
    land_feeds(app, [STATUS_CHANGES], partition_by=())
    return landing_table(app.lake, STATUS_CHANGES, partition_by=()).read()


def ingest_unified_activity(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land all feeds in one activity table, and return each message's position and main fields."""
    app = StreamApp.replaying(spark, data_dir, lake_root)
    run_streams([start_unified_landing(app)])
    fields = ["event_time", "sessionId", "userId", "page", "success", "artist", "song"]
    return activity_table(app.lake).read().select(*POSITION_COLUMNS, *fields)


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land the valid messages of all feeds, and return the quarantined ones with their reasons."""
    app = StreamApp.replaying(spark, data_dir, lake_root)
    land_validated(app)
    rejected = quarantine_table(app.lake).read()
    return rejected.select(
        *POSITION_COLUMNS, "reason", F.length("msg_value").alias("n_bytes")
    )
