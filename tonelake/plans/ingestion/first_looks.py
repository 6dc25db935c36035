"""End-to-end jobs that ingest raw messages and query the results."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import FEEDS, LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, Feed
from tonelake.functions.events import has, is_server_error, total_listen_seconds
from tonelake.functions.times import is_valid_time, utc_date
from tonelake.plans.ingestion.landing import all_landed_events, land_recorded_messages
from tonelake.streaming.app import StreamApp, run_streams
from tonelake.streaming.monitor import start_monitor, traffic_table

DEFAULT_RANGE_START = datetime(2025, 10, 31, 20, 30, tzinfo=UTC)
DEFAULT_RANGE_END = datetime(2025, 11, 1, 20, 30, tzinfo=UTC)


def listens_per_hour(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land the listens, then count plays and distinct listeners per hour."""
    listens = (
        land_recorded_messages(spark, data_dir, lake_root, LISTENS)
        .landed(LISTENS)
        .read()
    )
    by_hour = listens.filter(has("date")).groupBy("date", "hour")
    return by_hour.agg(
        F.count("*").alias("plays"), F.count_distinct("userId").alias("listeners")
    )


def extract_time_range(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    start: datetime = DEFAULT_RANGE_START,
    end: datetime = DEFAULT_RANGE_END,
) -> DataFrame:
    """Land the page views, then extract those in `[start, end)`, e.g. for incident analysis."""
    table = land_recorded_messages(spark, data_dir, lake_root, PAGE_VIEWS).landed(
        PAGE_VIEWS
    )
    columns = ["ts", "sessionId", "userId", "page", "status", "date", "hour"]
    return table.read_range(start, end).select(*columns)


def daily_service_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land all feeds, then report daily users, traffic, listening time, logins and plan changes."""

    def is_from_feed(feed: Feed) -> Column:
        return F.col("topic") == feed.topic

    events = all_landed_events(
        land_recorded_messages(spark, data_dir, lake_root, *FEEDS)
    )
    by_day = events.filter(is_valid_time()).groupBy(utc_date().alias("event_date"))
    return by_day.agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_if(is_from_feed(PAGE_VIEWS)).alias("page_views"),
        F.count_if(is_from_feed(LISTENS)).alias("listens"),
        F.count_if(is_from_feed(LOGINS)).alias("logins"),
        F.count_if(is_from_feed(STATUS_CHANGES)).alias("status_changes"),
        F.count_if(is_from_feed(PAGE_VIEWS) & is_server_error()).alias("server_errors"),
        F.count_if(is_from_feed(LOGINS) & ~F.col("success")).alias("failed_logins"),
        (total_listen_seconds() / 3600).alias("listen_hours"),
    )


def monitor_listen_batches(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Monitor the listen stream, logging each batch, and return row counts per arrival minute.

    `n_blank` counts messages in which no field could be parsed.
    """
    app = StreamApp.replaying(spark, data_dir, lake_root)
    run_streams([start_monitor(app)])
    by_minute = traffic_table(app.lake).read().groupBy("minute_start")
    return by_minute.agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_blank").alias("n_blank")
    )
