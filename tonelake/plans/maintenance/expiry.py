"""Enforce retention on landed tables by replacing expired partitions with an hourly summary."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonelake.feeds import FEEDS, Feed
from tonelake.operators.rows import union_all
from tonelake.plans.ingestion.landing import all_landed_events, land_recorded_messages
from tonelake.session import run_concurrently
from tonelake.storage.lake import Lake
from tonelake.storage.landed import HOURLY_PARTITION_COLUMNS, LayoutMismatchError

DEFAULT_RETENTION_START = date(2025, 10, 29)
_SUMMARY_SCHEMA = "date string, hour int, n_rows bigint, n_users bigint, users binary, change_id string"


class FeedRetention:
    """Enforces retention for one feed and maintains a summary of its expired hourly partitions.

    The summary is written first, tagged with the ID of the change that will drop the partitions.
    Summary rows from uncommitted changes are ignored and later overwritten, so an interrupted run
    causes no data loss or double counting.
    """

    def __init__(self, lake: Lake, feed: Feed):
        self.table = lake.landed(feed)
        self._summary = lake.published(
            f"expired_hours/{feed.topic}", StructType.fromDDL(_SUMMARY_SCHEMA)
        )

    def expire(self, retention_start: date) -> None:
        """Summarise and drop partitions before `retention_start`, leaving all others untouched."""
        if not self.table.partition_by:
            raise LayoutMismatchError(
                f"{self.table.path} is flat, so it has no days to drop"
            )
        base_version = self.table.version()
        change_id = uuid4().hex
        expired = self.table.read_with_files().filter(
            F.col("date") < retention_start.isoformat()
        )
        if expired.isEmpty():
            return
        user_counts = expired.groupBy(
            *HOURLY_PARTITION_COLUMNS, F.col("userId").cast("bigint").alias("user")
        ).count()
        hourly_stats = user_counts.groupBy(*HOURLY_PARTITION_COLUMNS).agg(
            F.sum("count").alias("n_rows"),
            F.count("user").alias("n_users"),
            F.hll_sketch_agg("user").alias("users"),
            F.lit(change_id).alias("change_id"),
        )
        self._summary.replace(
            self._applied().unionByName(hourly_stats).hint("rebalance")
        )
        self.table.drop(base_version, expired, change_id)

    def summary(self) -> DataFrame:
        """Return `n_rows` and `n_users` for each expired hour.

        Late-arriving rows can recreate a partition, which then expires again. Its row count stays
        exact, but its user count is estimated from HLL sketches because the user IDs are gone.
        """
        n_summaries = F.count("*")
        estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
        n_users = F.greatest(F.max("n_users"), F.when(n_summaries > 1, estimate)).alias(
            "n_users"
        )
        return (
            self._applied()
            .groupBy(*HOURLY_PARTITION_COLUMNS)
            .agg(F.sum("n_rows").alias("n_rows"), n_users)
        )

    def _applied(self) -> DataFrame:
        summaries = self._summary.read()
        changes = summaries.select("change_id").distinct().collect()
        applied_ids = [
            change for (change,) in changes if self.table.log.has_applied(change)
        ]
        return summaries.filter(F.col("change_id").isin(applied_ids))


def expire_old_partitions(
    spark: SparkSession,
    data_dir: str,
    retention_start: date = DEFAULT_RETENTION_START,
    lake_root: str | None = None,
) -> DataFrame:
    """Land all feeds, replace expired partitions with a summary, and return stats for every hour.

    `rows_left` counts the hour's rows still in the table. The null date partition never expires.
    """
    lake = land_recorded_messages(spark, data_dir, lake_root, *FEEDS)

    def expire_and_summarise(feed: Feed) -> DataFrame:
        retention = FeedRetention(lake, feed)
        retention.expire(retention_start)
        return retention.summary().withColumns(
            {"topic": F.lit(feed.topic), "expired": F.lit(True)}
        )

    summaries = run_concurrently(
        spark, (partial(expire_and_summarise, feed) for feed in FEEDS)
    )
    retained_by_hour = all_landed_events(lake).groupBy(
        "topic", *HOURLY_PARTITION_COLUMNS
    )
    retained_stats = retained_by_hour.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("userId").alias("n_users"),
        F.count("*").alias("rows_left"),
    )
    by_hour = union_all([retained_stats, *summaries]).groupBy(
        "topic", *HOURLY_PARTITION_COLUMNS
    )
    return by_hour.agg(
        (F.count("expired") > 0).alias("expired"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_rows", "n_users", "rows_left")
        ),
    )
