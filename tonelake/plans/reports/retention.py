"""Active user counts, cohort retention and subscription survival."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, PAGE_VIEWS, STATUS_CHANGES
from tonelake.functions.events import (
    CANCEL_PAGE,
    DOWNGRADE_PAGE,
    UPGRADE_PAGE,
    has,
    has_valid_ts_and_fields,
)
from tonelake.functions.numbers import floor_div
from tonelake.functions.text import normalize_label
from tonelake.functions.times import DAY_MS, is_valid_time, utc_date, week_start
from tonelake.operators.rows import union_all
from tonelake.operators.sequences import Sequences
from tonelake.operators.service_days import service_days
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import stage

ROLLING_DAYS = (1, 7, 28)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day active users, and stickiness (daily / 28-day).

    Each user is counted on their last active day in a window. This only requires a daily histogram
    of the gap until each user's next active day, which has at most 28 rows per day.
    """
    max_window_days = max(ROLLING_DAYS)
    events = union_all(
        read_feed(spark, data_dir, feed) for feed in (PAGE_VIEWS, LISTENS)
    )
    user_days = events.filter(has_valid_ts_and_fields("userid")).select(
        "userid", utc_date().alias("day")
    )
    next_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    gap_days = F.least(F.datediff(next_day, "day"), F.lit(max_window_days))
    gap_counts = (
        user_days.distinct().withColumn("away", gap_days).groupBy("day", "away").count()
    )

    exploded = gap_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("away") - 1))
    )
    rolling_counts = [
        F.sum(F.when(F.col("age") < window_days, F.col("count"))).alias(
            f"users_{window_days}d"
        )
        for window_days in ROLLING_DAYS
    ]
    report = exploded.groupBy(F.date_add("day", "age").alias("event_date")).agg(
        *rolling_counts
    )
    stickiness = F.col("users_1d") / F.col(f"users_{max_window_days}d")
    return report.filter(has("users_1d")).withColumn("stickiness", stickiness)


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each registration-week cohort."""
    views = read_feed(spark, data_dir, PAGE_VIEWS).filter(has("userid"))
    by_user_week = views.groupBy("userid", week_start(utc_date()).alias("week"))
    activity = by_user_week.agg(F.min(utc_date("registration")).alias("registered"))

    user_window = Window.partitionBy("userid")
    cohort_week = week_start(F.min("registered").over(user_window))
    cohort_activity = activity.select(
        cohort_week.alias("cohort_week"),
        floor_div(F.datediff("week", cohort_week), 7).cast("int").alias("week_no"),
        (F.row_number().over(user_window.orderBy("week")) == 1).alias(
            "stands_for_user"
        ),
    )
    weekly_counts = cohort_activity.groupBy("cohort_week", "week_no").agg(
        F.count_if("stands_for_user").alias("users"), F.count("*").alias("active_users")
    )
    cohort_users = F.sum("users").over(Window.partitionBy("cohort_week"))
    return weekly_counts.select(
        "cohort_week",
        "week_no",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    ).filter(F.col("week_no") >= 0)


def observed_span(page_views: DataFrame) -> tuple[int, int]:
    """Return the inclusive bounds of the observation period in epoch milliseconds.

    The bounds come from the page views' `service_days` to exclude outlier dates caused by
    incorrect clocks.
    """
    by_day = page_views.filter(is_valid_time()).groupBy(
        floor_div("ts", DAY_MS).alias("day")
    )
    observed_days = service_days(by_day.agg(F.count("*").alias("total")))
    first_day, last_day = observed_days.agg(F.min("day"), F.max("day")).first()
    return (
        (0, -1)
        if first_day is None
        else (first_day * DAY_MS, (last_day + 1) * DAY_MS - 1)
    )


def paid_period_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of paid periods by days since upgrade.

    `survival` is the share still paid at the end of each day. A period starts with an upgrade,
    unless one is already open, and ends with the next downgrade or cancellation. Open periods are
    right-censored at the end of `observed_span`, and changes outside that span are ignored.
    """
    first_ms, last_ms = observed_span(read_feed(spark, data_dir, PAGE_VIEWS))
    page = normalize_label("page")
    churn_pages = (DOWNGRADE_PAGE.lower(), CANCEL_PAGE.lower())
    changes = (
        read_feed(spark, data_dir, STATUS_CHANGES)
        .filter(has("userid") & F.col("ts").between(first_ms, last_ms))
        .filter(page.isin(UPGRADE_PAGE.lower(), *churn_pages))
        .select("userid", "ts", page.isin(*churn_pages).alias("ends"))
    )
    with_previous = Sequences.of(changes, "userid", "ts", "ends").with_previous()
    transitions = with_previous.filter(
        F.col("ends") != F.ifnull("previous.ends", F.lit(True))
    ).drop("previous")
    periods = (
        Sequences.of(stage(transitions), "userid", "ts", "ends")
        .with_next()
        .filter("not ends")
    )

    day_no = floor_div(F.ifnull("next.ts", F.lit(last_ms)) - F.col("ts"), DAY_MS).alias(
        "day_no"
    )
    daily_counts = periods.groupBy(day_no).agg(
        F.count("next").alias("n_ended"), F.count_if(F.isnull("next")).alias("n_open")
    )
    at_risk = F.sum(F.col("n_ended") + F.col("n_open")).over(
        Window.orderBy(F.desc("day_no"))
    )
    risk_table = daily_counts.select(
        "day_no", at_risk.alias("n_at_risk"), "n_ended", "n_open"
    )
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(
        Window.orderBy("day_no")
    )
    return risk_table.withColumn("survival", survival)
