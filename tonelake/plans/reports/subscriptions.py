"""Reports on subscription changes between the free and paid plans."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, PAGE_VIEWS, STATUS_CHANGES
from tonelake.functions.events import (
    ADVERT_PAGE,
    CANCEL_PAGE,
    DOWNGRADE_PAGE,
    LEVELS,
    OFFER_PAGE,
    UPGRADE_PAGE,
    has,
    has_valid_ts_and_fields,
)
from tonelake.functions.numbers import floor_div
from tonelake.functions.text import normalize_label
from tonelake.functions.times import utc_date
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import union_all
from tonelake.operators.sequences import Running, Sequences
from tonelake.sources.tables import read_feed


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each ordered funnel step: advert, upgrade page, completed upgrade.

    Each session is attributed to the date of its first advert.
    """

    def ts_if_page(page: str) -> Column:
        return F.when(F.col("page") == page, F.col("ts"))

    views = read_feed(spark, data_dir, PAGE_VIEWS).filter(
        has_valid_ts_and_fields("sessionid")
    )
    by_session = views.filter(F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE)).groupBy(
        "sessionid"
    )
    advert_sessions = by_session.agg(
        F.min(ts_if_page(ADVERT_PAGE)).alias("advert_ts"),
        F.max(ts_if_page(UPGRADE_PAGE)).alias("upgrade_ts"),
    ).filter(has("advert_ts"))

    offer_views = views.filter(F.col("page") == OFFER_PAGE).select("sessionid", "ts")
    offers_after_advert = skew_safe_join(
        offer_views, advert_sessions, ["sessionid"]
    ).filter(F.col("ts") > F.col("advert_ts"))
    converted = (
        F.bool_or(F.col("upgrade_ts") > F.col("ts")).eqNullSafe(True).alias("converted")
    )
    offer_sessions = offers_after_advert.groupBy("sessionid").agg(converted)

    sessions = advert_sessions.join(offer_sessions, "sessionid", "left")
    funnel = sessions.groupBy(utc_date("advert_ts").alias("event_date")).agg(
        F.count("*").alias("n_advert"),
        F.count("converted").alias("n_offer"),
        F.count_if("converted").alias("n_converted"),
    )
    return funnel.withColumn(
        "conversion_rate", F.col("n_converted") / F.col("n_advert")
    )


def daily_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and cancellations per day, with the cumulative net change.

    Page matching ignores case and surrounding spaces, and changes are deduplicated.
    """
    change_types = {
        "upgrades": UPGRADE_PAGE,
        "downgrades": DOWNGRADE_PAGE,
        "cancellations": CANCEL_PAGE,
    }
    pages = {name: page.lower() for name, page in change_types.items()}
    events = read_feed(spark, data_dir, STATUS_CHANGES).filter(
        has_valid_ts_and_fields("userid")
    )
    cleaned = events.select("userid", "ts", normalize_label("page").alias("page"))
    changes = cleaned.filter(F.col("page").isin(*pages.values())).distinct()
    daily_counts = changes.groupBy(utc_date().alias("event_date")).agg(
        *(F.count_if(F.col("page") == page).alias(name) for name, page in pages.items())
    )
    net_change = F.col("upgrades") - F.col("downgrades") - F.col("cancellations")
    running_net = F.sum(net_change).over(Window.orderBy("event_date"))
    return daily_counts.withColumns(
        {"net_change": net_change, "running_net": running_net}
    )


def listens_with_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each listen to the user's latest plan change and flag level mismatches.

    Listens and changes are unioned and the latest change is forward-filled, which avoids joining
    each listen to all of its user's changes. Paid takes precedence when changes share a timestamp.
    """
    listens, changes = (
        read_feed(spark, data_dir, feed)
        .filter(has_valid_ts_and_fields("userid"))
        .select("userid", "ts", normalize_label("level").alias("level"))
        for feed in (LISTENS, STATUS_CHANGES)
    )
    # Pack timestamp and level into one integer so max() picks the latest change, paid on ties.
    packed = (F.col("ts") * 2 + (F.col("level") == "paid").cast("int")).alias("change")
    changes = changes.filter(F.col("level").isin(LEVELS)).select("userid", "ts", packed)
    timeline = Sequences.of(union_all([listens, changes]), "userid", "ts")
    forward_filled = timeline.with_running({"latest": Running.max("change")})

    change_level = F.get(F.lit(LEVELS), (F.col("latest") % 2).cast("int"))
    return forward_filled.filter(F.isnull("change")).select(
        "userid",
        "ts",
        "level",
        floor_div("latest", 2).alias("change_ts"),
        change_level.alias("change_level"),
        (F.col("level") != change_level).eqNullSafe(True).alias("mismatch"),
    )
