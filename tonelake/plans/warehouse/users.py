"""Per-user tables: daily activity and subscription level history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, Feed
from tonelake.functions.events import (
    LEVELS,
    has_valid_ts_and_fields,
    total_listen_seconds,
)
from tonelake.functions.text import normalize_label
from tonelake.functions.times import utc_date
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import distinct_events, union_all
from tonelake.operators.sequences import Running, Sequences
from tonelake.sources.tables import read_feed
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import stage


def user_daily_activity(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate and aggregate the four feeds, publishing one row per user and day."""

    def read_events(feed: Feed, *columns: Column | str) -> DataFrame:
        valid_events = read_feed(spark, data_dir, feed).filter(
            has_valid_ts_and_fields("userid")
        )
        event_date = utc_date().alias("event_date")
        return distinct_events(
            valid_events, "userid", "sessionid", event_date, *columns
        )

    activity = union_all(
        [
            read_events(PAGE_VIEWS, F.lit(True).alias("is_view")),
            read_events(LISTENS, F.lit(True).alias("is_listen"), "duration"),
            read_events(STATUS_CHANGES, F.lit(True).alias("is_change")),
            read_events(LOGINS, "success"),
        ]
    )
    daily_activity = activity.groupBy("userid", "event_date").agg(
        F.count("is_view").alias("page_views"),
        F.count("is_listen").alias("listens"),
        F.count("is_change").alias("status_changes"),
        F.count_if("success").alias("logins_ok"),
        F.count_if(~F.col("success")).alias("logins_failed"),
        total_listen_seconds().alias("listen_seconds"),
        F.count_distinct("sessionid").alias("n_sessions"),
    )
    return Lake(spark, lake_root).publish(
        "user_daily_activity", daily_activity, ["event_date"]
    )


def _level_observations(events: DataFrame) -> DataFrame:
    """Return each user's `is_paid` status at every `ts` where it may have changed.

    Most user-days have a single level, so only their earliest timestamp is kept.
    """
    level = normalize_label("level")
    user_day_key = ["userid", "day"]
    level_events = events.filter(
        has_valid_ts_and_fields("userid") & level.isin(LEVELS)
    ).select(
        "userid", "ts", utc_date().alias("day"), (level == "paid").alias("is_paid")
    )
    any_paid = F.bool_or("is_paid").alias("is_paid")
    is_mixed = (F.bool_or("is_paid") != F.bool_and("is_paid")).alias("is_mixed")
    user_days = stage(
        level_events.groupBy(*user_day_key).agg(
            F.min("ts").alias("ts"), any_paid, is_mixed
        )
    )

    mixed_day_events = skew_safe_join(
        level_events,
        user_days.filter("is_mixed").select(*user_day_key),
        user_day_key,
        "semi",
    )
    mixed_day_levels = mixed_day_events.groupBy("userid", "ts").agg(any_paid)
    return mixed_day_levels.unionByName(
        user_days.filter(~F.col("is_mixed")).select(mixed_day_levels.columns)
    )


def level_periods(events: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 level history from events with `userid`, `ts` and `level`.

    Paid takes precedence when both levels occur at the same timestamp.
    """
    observations = Sequences.of(
        stage(_level_observations(events)), "userid", "ts", "is_paid"
    )
    is_change = ~F.col("is_paid").eqNullSafe(F.col("previous.is_paid"))
    changes = stage(observations.with_previous().filter(is_change).drop("previous"))

    version_counter = {"version_no": Running.sum(F.lit(1))}
    starts = stage(Sequences.of(changes, "userid", "ts").with_running(version_counter))
    join_keys = ["userid", "version_no"]
    ends = starts.select("userid", F.col("version_no") - 1, "ts").toDF(
        *join_keys, "to_ts"
    )
    periods = starts.join(ends, join_keys, "left")
    return periods.select(
        "userid",
        F.col("version_no").cast("int"),
        F.when(F.col("is_paid"), "paid").otherwise("free").alias("level"),
        F.col("ts").alias("from_ts"),
        "to_ts",
        F.isnull("to_ts").alias("is_current"),
    )


def user_level_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish each user's free and paid periods as an SCD Type 2 table for point-in-time reports."""
    events = union_all(
        read_feed(spark, data_dir, feed) for feed in (PAGE_VIEWS, STATUS_CHANGES)
    )
    return Lake(spark, lake_root).publish("user_level_history", level_periods(events))
