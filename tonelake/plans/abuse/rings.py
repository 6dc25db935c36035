"""Detect related accounts from similar listening histories and shared sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, PAGE_VIEWS
from tonelake.functions.events import SONG_KEY, has
from tonelake.operators.components import component_roots
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.minhash import find_similar_sets
from tonelake.sources.tables import read_feed

SIMILAR_USER_MIN_JACCARD = 0.6
SIMILAR_USER_MIN_SONGS = 10


def approx_lookalike_accounts(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: float = SIMILAR_USER_MIN_JACCARD,
    min_songs: int = SIMILAR_USER_MIN_SONGS,
) -> DataFrame:
    """Find pairs of accounts that play nearly the same songs, a sign of artificial streaming.

    Accounts with ten or more songs match if their Jaccard similarity is at least 0.6. Reported
    metrics are exact. About 2% of pairs right at the threshold are missed; pairs with identical
    song sets never are.
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(has("userid", *SONG_KEY))
    user_songs = listens.select(
        F.col("userid").alias("owner"), F.xxhash64(*SONG_KEY).alias("item")
    )
    pairs = find_similar_sets(user_songs, min_jaccard, min_songs)
    return pairs.toDF("userid_a", "userid_b", "shared_songs", "jaccard")


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared device sessions.

    A group's ID is its minimum `userid`. Each user in a session is linked only to the session's
    minimum user, which gives the same components as linking every pair of users.
    """
    views = read_feed(spark, data_dir, PAGE_VIEWS).filter(has("userid"))
    session_users = (
        views.filter(has("sessionid")).select("sessionid", "userid").distinct()
    )
    sessions = session_users.groupBy("sessionid").agg(
        F.min("userid").alias("host"), F.count("*").alias("n")
    )
    edges = skew_safe_join(
        session_users, sessions.filter(F.col("n") > 1), ["sessionid"]
    ).select("userid", "host")

    roots = component_roots(edges).toDF("userid", "group_id")
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    users = views.select("userid").distinct().join(roots, "userid", "left")
    members = users.withColumn("group_id", F.coalesce("group_id", "userid"))
    return skew_safe_join(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
