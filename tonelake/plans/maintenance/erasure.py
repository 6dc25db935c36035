"""Write copies of the feeds with all data erased for users who cancelled their account."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import STATUS_CHANGES
from tonelake.functions.events import CANCEL_PAGE, has
from tonelake.functions.times import utc_date
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import union_all
from tonelake.session import run_concurrently
from tonelake.sources.tables import read_feeds
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import stage


class IncompleteErasureError(RuntimeError):
    """Raised when an output table still contains rows for a user marked for erasure."""


def erase_users(
    feeds: Mapping[str, DataFrame], users: DataFrame, lake: Lake
) -> dict[str, DataFrame]:
    """Publish each feed without the given `userid`s, then verify and return the published tables.

    Anonymous rows from any session used by one of these users are also removed, since the session
    could re-identify the user.
    """
    users = stage(users.select("userid").filter(has("userid")).distinct())
    user_sessions = union_all(
        events.select("userid", "sessionid") for events in feeds.values()
    )
    user_sessions = user_sessions.filter(has("userid", "sessionid")).distinct()
    sessions = skew_safe_join(user_sessions, users, ["userid"], "semi")

    # Key each row by user, or by session if anonymous, so each feed needs only one anti join.
    key_dfs = [
        users,
        sessions.select(F.col("sessionid").alias("guest_session")).distinct(),
    ]
    erasure_keys = stage(union_all(key_dfs))
    guest_session = F.when(F.isnull("userid"), F.col("sessionid"))

    def erase_and_publish(name: str) -> DataFrame:
        keyed = feeds[name].withColumn("guest_session", guest_session)
        filtered = skew_safe_join(
            keyed, erasure_keys, erasure_keys.columns, "anti"
        ).drop("guest_session")
        return lake.publish(f"erased/{name}", filtered)

    published = dict(
        zip(
            feeds,
            run_concurrently(
                lake.spark, (partial(erase_and_publish, name) for name in feeds)
            ),
        )
    )
    remaining_users = union_all(
        events.select("userid") for events in published.values()
    ).distinct()
    if n_unerased := skew_safe_join(remaining_users, users, ["userid"], "semi").count():
        raise IncompleteErasureError(f"rows of {n_unerased} erased users remain")
    return published


def erase_cancelled_users(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write all feeds without users who ever cancelled, and count removed rows per feed and day."""
    feeds = read_feeds(spark, data_dir)
    cancellations = feeds[STATUS_CHANGES.topic].filter(F.col("page") == CANCEL_PAGE)
    published = erase_users(feeds, cancellations, Lake(spark, lake_root))
    rows = union_all(
        events.select(F.lit(name), utc_date(), F.lit(is_kept)).toDF(
            "feed", "event_date", "is_kept"
        )
        for is_kept, tables in ((False, feeds), (True, published))
        for name, events in tables.items()
    )
    n_kept = F.count_if("is_kept")
    return rows.groupBy("feed", "event_date").agg(
        (F.count_if(~F.col("is_kept")) - n_kept).alias("rows_removed"),
        n_kept.alias("rows_kept"),
    )
