"""Audits of the stored feeds: outages, data quality and cross-feed reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, PAGE_VIEWS
from tonelake.functions.events import (
    EVENT_KEY,
    LEVELS,
    SONG_PAGE,
    has_valid_coordinates,
    has_valid_ts_and_fields,
)
from tonelake.functions.numbers import floor_div
from tonelake.functions.times import HOUR_MS, is_valid_time, period_start
from tonelake.operators.rows import deduplicate_with_counts, union_all
from tonelake.sources.tables import read_feed, read_feeds

# An hour counts as normal if it has at least a tenth of the feed's mean hourly row count.
NORMAL_ONE_IN = 10


def quality_rules() -> dict[str, Column]:
    """Map each row-level data quality rule to its failure condition."""
    return {
        "bad_time": ~has_valid_ts_and_fields("ts"),
        "no_user": F.isnull("userid"),
        "no_session": F.isnull("sessionid"),
        "bad_level": ~F.col("level").isin(LEVELS),
        "bad_position": ~has_valid_coordinates(),
        "before_registration": F.col("ts") < F.col("registration"),
    }


def count_rule_failures(events: DataFrame) -> DataFrame:
    """Count checked and failed rows per rule; `repeated` counts duplicates after the first copy."""
    rules = quality_rules()
    deduplicated = deduplicate_with_counts(
        events, *(condition.alias(name) for name, condition in rules.items())
    )
    copies = F.col("copies")
    failures = {name: F.when(F.col(name), copies) for name in rules} | {
        "repeated": copies - 1
    }
    metrics = {"n_rows": copies} | failures
    totals = deduplicated.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )
    return totals.unpivot("n_rows", list(failures), "rule_name", "n_failed")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality rule, in a single pass per feed."""
    return union_all(
        count_rule_failures(events).select(
            F.lit(name).alias("feed"), "rule_name", "n_rows", "n_failed"
        )
        for name, events in read_feeds(spark, data_dir).items()
    )


def feed_outage_windows(
    spark: SparkSession, data_dir: str, threshold_divisor: int = NORMAL_ONE_IN
) -> DataFrame:
    """Find gaps between normal-volume hours in which a feed has few or no events.

    These gaps are backfill candidates. The window functions only process hourly counts, and empty
    hours are never generated, so an outlier event from decades ago adds just one row.
    """
    hour = floor_div("ts", HOUR_MS).alias("hour")
    event_hours = union_all(
        events.filter(is_valid_time()).select(F.lit(name).alias("feed"), hour)
        for name, events in read_feeds(spark, data_dir).items()
    )
    hourly_counts = event_hours.groupBy("feed", "hour").count()

    feed_window = Window.partitionBy("feed")
    ordered_window = feed_window.orderBy("hour")
    scaled_count = F.col("count") * threshold_divisor * F.count("*").over(feed_window)
    window_columns = {
        "is_normal": scaled_count >= F.sum("count").over(feed_window),
        "rows_through": F.sum("count").over(ordered_window),
    }
    normal_hours = hourly_counts.withColumns(window_columns).filter("is_normal")

    start = F.col("hour") + 1
    end = F.lead("hour").over(ordered_window)
    rows_before_end = F.lead(F.col("rows_through") - F.col("count")).over(
        ordered_window
    )
    gaps = normal_hours.select(
        "feed",
        F.timestamp_millis(start * HOUR_MS).alias("gap_start"),
        F.timestamp_millis(end * HOUR_MS).alias("gap_end"),
        (end - start).alias("n_hours"),
        (rows_before_end - F.col("rows_through")).alias("n_rows"),
    )
    return gaps.filter(F.col("n_hours") > 0)


def reconcile_listens_with_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched listens and successful song requests per hour."""
    listens = read_feed(spark, data_dir, LISTENS)
    views = read_feed(spark, data_dir, PAGE_VIEWS)
    requests = views.filter((F.col("page") == SONG_PAGE) & (F.col("status") == 200))
    combined = union_all(
        df.filter(has_valid_ts_and_fields(*EVENT_KEY)).select(
            *EVENT_KEY, F.lit(is_listen).alias("is_listen")
        )
        for df, is_listen in ((listens, True), (requests, False))
    )
    events = combined.groupBy(*EVENT_KEY).agg(
        F.bool_or("is_listen").alias("heard"),
        F.bool_or(~F.col("is_listen")).alias("requested"),
    )
    has_listen = F.col("heard")
    has_request = F.col("requested")
    return events.groupBy(period_start("ts", HOUR_MS).alias("hour_start")).agg(
        F.count_if(has_listen & has_request).alias("n_both"),
        F.count_if(~has_request).alias("n_listen_only"),
        F.count_if(~has_listen).alias("n_view_only"),
    )
