"""Jobs that replay recorded messages incrementally to simulate a broker.

They use real traffic to show how the streams handle restarts, late events and backlogs.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import FEED_TOPICS, LISTENS, PAGE_VIEWS
from tonelake.functions.times import (
    HOUR_MS,
    arrival_date,
    arrival_ms,
    epoch_ms,
    period_start,
)
from tonelake.operators.rows import union_all
from tonelake.sources.inbox import write_to_inbox, create_inbox, create_replay_source
from tonelake.sources.messages import FileSource, KafkaSource
from tonelake.sources.tables import read_messages, recorded_source
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import materialize
from tonelake.streaming.app import AVAILABLE_NOW, StreamApp, run_streams
from tonelake.streaming.ingest import land_feeds, landing_table, start_landing
from tonelake.streaming.monitor import start_tail, tail_table
from tonelake.streaming.progress import build_progress_report, recording_progress
from tonelake.streaming.receipts import receipts_table, start_receipts

DEFAULT_STOP_AT = datetime(2025, 10, 30, tzinfo=UTC)
DEFAULT_SCHEMA_CHANGE = datetime(2025, 10, 31, tzinfo=UTC)
REPLAY_BATCHES = 3

WIDE_PAGE_VIEWS = PAGE_VIEWS.evolved("sessionId bigint, userId bigint, network string")


def create_replay_app(spark: SparkSession, data_dir: str, *topics: str) -> StreamApp:
    """Create an app that replays the given topics into a new lake, batched in arrival order."""
    source = create_replay_source(
        read_messages(spark, data_dir, *topics), REPLAY_BATCHES
    )
    return StreamApp(source, Lake(spark), AVAILABLE_NOW)


def _split_at(messages: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("broker_time") < F.timestamp_millis(
        F.lit(epoch_ms(cutoff))
    )
    return messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP_AT
) -> DataFrame:
    """Stop and restart the page view stream, and count rows per partition after each run.

    The first run reads messages from before `stop_at`, the second has no new input and the third
    reads the rest. `rows_idle` equals `rows_first`; `rows_final` sums to the topic's message count.
    """
    before_stop, after_stop = _split_at(
        read_messages(spark, data_dir, PAGE_VIEWS.topic), stop_at
    )
    inbox = create_inbox(spark)
    app = StreamApp(FileSource(inbox), Lake(spark), AVAILABLE_NOW)
    runs = {"rows_first": before_stop, "rows_idle": None, "rows_final": after_stop}
    counts = []
    for run, messages in runs.items():
        if messages is not None:
            write_to_inbox(messages, inbox)
        land_feeds(app, [PAGE_VIEWS])
        by_partition = app.lake.landed(PAGE_VIEWS).read().groupBy("date", "hour")
        counts.append(materialize(by_partition.agg(F.count("*").alias(run))))
    agg_exprs = [F.zeroifnull(F.sum(run)).alias(run) for run in runs]
    return union_all(counts).groupBy("date", "hour").agg(*agg_exprs)


def evolve_feed_schema(
    spark: SparkSession, data_dir: str, change_at: datetime = DEFAULT_SCHEMA_CHANGE
) -> DataFrame:
    """Restart the page view stream with wider ID types and a new field, and read both versions.

    The stream reuses its checkpoint and table, and files from before `change_at` are not
    rewritten. Their rows have nulls for `network` and for IDs that overflow 32 bits.
    """
    batches = _split_at(read_messages(spark, data_dir, PAGE_VIEWS.topic), change_at)
    inbox = create_inbox(spark)
    app = StreamApp(FileSource(inbox), Lake(spark), AVAILABLE_NOW)
    for feed, messages in zip((PAGE_VIEWS, WIDE_PAGE_VIEWS), batches):
        write_to_inbox(messages, inbox)
        land_feeds(app, [feed])
    version = F.ifnull("schema_version", F.lit(PAGE_VIEWS.version)).alias(
        "schema_version"
    )
    fields = ["ts", "sessionId", "userId", "page", "network", "date", "hour"]
    return app.lake.landed(PAGE_VIEWS).read().select(version, *fields)


def tail_listens_compact(
    spark: SparkSession, data_dir: str, start_at: datetime = DEFAULT_STOP_AT
) -> DataFrame:
    """Tail the listen topic from its latest offset at `start_at`; return new rows in compact form.

    The stream is stopped while the new messages arrive. It still reads them, because a restart
    resumes from the checkpoint rather than from the new latest offset.
    """
    backlog, new_messages = _split_at(
        read_messages(spark, data_dir, LISTENS.topic), start_at
    )
    inbox = create_inbox(spark)
    app = StreamApp(FileSource(inbox, starting="latest"), Lake(spark), AVAILABLE_NOW)
    for messages in (backlog, new_messages):
        write_to_inbox(messages, inbox)
        run_streams([start_tail(app)])
    return tail_table(app.lake).read()


def late_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land listens in batches, and count rows per partition and arrival date.

    `n_late` counts rows that arrived after their event-time hour had ended.
    """
    app = create_replay_app(spark, data_dir, LISTENS.topic)
    run_streams([start_landing(app, LISTENS, keep=["broker_time"])])
    landed = landing_table(app.lake, LISTENS, keep=["broker_time"]).read()
    is_late = period_start(arrival_ms(), HOUR_MS) > F.col("event_time")
    return landed.groupBy("date", "hour", arrival_date().alias("arrival_date")).agg(
        F.count("*").alias("n_rows"), F.count_if(is_late).alias("n_late")
    )


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all feeds from a backlog, and report each batch's rows, duration and remaining backlog.

    `overran` flags batches that would have exceeded the one-minute trigger interval.
    """
    app = create_replay_app(spark, data_dir, *FEED_TOPICS)
    with recording_progress(app):
        land_feeds(app)
    return build_progress_report(app.lake)


def read_live_broker(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    starting: str = "earliest",
    messages_per_batch: int = 1_000_000,
    files_per_batch: int = 100,
    lake_root: str | None = None,
) -> DataFrame:
    """Read all topics with a rate limit, and return the offsets consumed by each batch.

    Reads from Kafka if `servers` is set, limited by `messages_per_batch`, and otherwise from the
    messages being recorded in `data_dir`, limited by `files_per_batch`. A lake's first run starts
    at the `earliest` or `latest` offset. Later runs resume from the checkpoint, and fail if
    retention has removed unread messages.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be earliest or latest")
    if servers:
        source = KafkaSource(servers, starting, messages_per_batch)
    else:
        file_source = recorded_source(spark, data_dir)
        source = replace(
            file_source, starting=starting, max_files_per_batch=files_per_batch
        )
    app = StreamApp(source, Lake(spark, lake_root), AVAILABLE_NOW)
    run_streams([start_receipts(app)])
    return receipts_table(app.lake).read()
