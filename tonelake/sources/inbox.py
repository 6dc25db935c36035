"""Inbox directories for replaying recorded or restored messages through file streams."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.functions.numbers import floor_div
from tonelake.functions.times import MINUTE_MS, arrival_ms
from tonelake.sources.messages import FileSource
from tonelake.storage.scratch import scratch_path

_MESSAGES_PER_FILE = 250_000


def create_inbox(spark: SparkSession) -> str:
    """Return a unique path in shared storage for a `FileSource` to watch."""
    return scratch_path(spark, "inbox")


def write_to_inbox(messages_df: DataFrame, inbox: str) -> None:
    """Append messages, unchanged, to an inbox directory."""
    messages_df.write.mode("append").parquet(inbox)


def create_replay_source(messages_df: DataFrame, n_batches: int) -> FileSource:
    """Create a source that replays messages in `n_batches` similar-sized batches by arrival time.

    Each batch is written as the same number of files, so its content depends only on arrival times.
    """
    spark = messages_df.sparkSession
    arrival_time = F.col("broker_time")
    counts_df = messages_df.groupBy(
        floor_div(arrival_ms(), MINUTE_MS).alias("minute")
    ).count()
    quantiles = F.percentile(
        "minute", [i / n_batches for i in range(n_batches)], F.col("count")
    )
    n_messages, start_minutes = counts_df.agg(F.sum("count"), quantiles).first()
    boundary_conditions = [
        arrival_time >= F.timestamp_millis(F.lit(int(minute) * MINUTE_MS))
        for minute in (start_minutes or [0] * n_batches)[1:]
    ]
    inbox = create_inbox(spark)
    n_files = 1 + (n_messages or 0) // (n_batches * _MESSAGES_PER_FILE)
    for reached_start, reached_end in pairwise(
        [F.lit(True), *boundary_conditions, F.lit(False)]
    ):
        write_to_inbox(
            messages_df.filter(reached_start & ~reached_end).repartition(n_files), inbox
        )
    return FileSource(inbox, max_files_per_batch=n_files)
