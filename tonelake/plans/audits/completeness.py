"""Reconciliation of landed tables against their source messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import FEEDS, Feed
from tonelake.functions.numbers import fingerprint
from tonelake.functions.payload import decode
from tonelake.functions.times import with_event_time
from tonelake.operators.rows import union_all
from tonelake.plans.ingestion.landing import land_recorded_messages
from tonelake.sources.tables import read_messages
from tonelake.storage.lake import Lake


def _checksums(events: DataFrame, feed: Feed, output_col: str) -> DataFrame:
    # Hashes are summed rather than XORed, because a pair of duplicate rows would cancel under XOR.
    typed_columns = (
        F.col(field.name).try_cast(field.dataType) for field in feed.landed_schema
    )
    checksum = fingerprint(*typed_columns).cast("decimal(28, 0)")
    return events.select(
        F.lit(feed.topic).alias("topic"), "date", "hour", checksum.alias(output_col)
    )


def compare_with_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Compare message counts (`n_sent`) with row counts (`n_landed`) per topic, date and hour.

    `is_complete` also compares a checksum of all values, which detects modified rows and missing
    rows masked by duplicates. Only the hourly totals are shuffled.
    """
    checksums = []
    for feed in FEEDS:
        sent = with_event_time(
            decode(messages.filter(F.col("topic") == feed.topic), feed.schema)
        )
        checksums.append(_checksums(sent, feed, "sent"))
        checksums.append(_checksums(lake.landed(feed).read(), feed, "landed"))
    by_hour = union_all(checksums).groupBy("topic", "date", "hour")
    n_sent = F.count("sent")
    n_landed = F.count("landed")
    return by_hour.agg(
        n_sent.alias("n_sent"),
        n_landed.alias("n_landed"),
        ((n_sent == n_landed) & (F.sum("sent") == F.sum("landed"))).alias(
            "is_complete"
        ),
    )


def landing_completeness(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Bring the landed feeds up to date, then reconcile each hour against the source messages."""
    lake = land_recorded_messages(spark, data_dir, lake_root, *FEEDS)
    return compare_with_messages(lake, read_messages(spark, data_dir))
