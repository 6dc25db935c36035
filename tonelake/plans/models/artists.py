"""Artist similarity, recommendations and frequent itemset mining."""

from datetime import datetime

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import has, has_valid_ts_and_fields
from tonelake.functions.times import epoch_ms
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.overlap import top_overlaps
from tonelake.operators.rows import number_rows, top_per_group, union_all
from tonelake.plans.models import DEFAULT_CUTOFF
from tonelake.session import task_count
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import materialize, stage

SIMILAR_ARTISTS = 5
NEIGHBOURS = 15
RECOMMENDATIONS = 10

# Minimum support: an artist set must appear in at least 1 in 200 sessions, and no fewer than 10.
FREQUENT_ONE_IN = 200
FREQUENT_MIN_SESSIONS = 10


def similar_artists(
    spark: SparkSession, data_dir: str, count: int = SIMILAR_ARTISTS
) -> DataFrame:
    """Return each artist's top `count` matches by exact Jaccard similarity of their listeners."""
    listens = read_feed(spark, data_dir, LISTENS).filter(has("artist", "userid"))
    artist_listeners = materialize(listens.select("artist", "userid").distinct())
    matches = top_overlaps(artist_listeners, "artist", "userid", count)
    return matches.withColumnsRenamed(
        {"other": "other_artist", "shared": "shared_listeners"}
    )


def recommend(
    listens: DataFrame, count: int = RECOMMENDATIONS, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Recommend artists using item-based collaborative filtering.

    Each artist a user has played adds to its neighbours' scores, weighted by similarity and log
    play count. Users with too few candidates fall back to the most popular artists they have not
    heard, with a score of 0. Scoring is linear in the number of observed user-artist pairs; users
    are never scored against the full catalogue.
    """
    # Use the popularity rank as a numeric artist ID and join the names back at the end.
    play_counts = materialize(listens.groupBy("userid", "artist").count())
    popularity = play_counts.groupBy("artist").agg(F.count("*").alias("listeners"))
    artist_ranks = number_rows(
        popularity, [F.desc("listeners"), "artist"], "place"
    ).drop("listeners")
    interactions = stage(
        skew_safe_join(play_counts, artist_ranks, ["artist"]).drop("artist")
    )

    # With size statistics for both sides, Spark streams the interactions through the join rather
    # than broadcasting them to a single task.
    similarities = stage(top_overlaps(interactions, "place", "userid", neighbours))
    contribution = (F.col("jaccard") * F.log1p("count")).alias("vote")
    contributions = skew_safe_join(interactions, similarities, ["place"])
    contributions = contributions.select(
        "userid", F.col("other").alias("place"), contribution
    )

    # A user who has played n artists has at least `count` unheard ones among the top n + `count`.
    rank_limits = interactions.groupBy("userid").agg(
        (F.count("*") + count).alias("depth")
    )
    fallback = rank_limits.select(
        "userid", F.explode(F.sequence(F.lit(1), "depth")).alias("place")
    )

    candidates = union_all([contributions, fallback, interactions]).groupBy(
        "userid", "place"
    )
    score = F.round(F.zeroifnull(F.sum("vote")), 9).alias("score")
    unheard = candidates.agg(score, F.count("count").alias("heard")).filter(
        F.col("heard") == 0
    )
    top_recs = top_per_group(
        unheard, ["userid"], [F.desc("score"), "place"], count, "rec_rank"
    )
    return skew_safe_join(top_recs, artist_ranks, ["place"]).select(
        "userid", "rec_rank", "artist", "score"
    )


def recommend_artists(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    count: int = RECOMMENDATIONS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Recommend `count` unheard artists to each user, training only on listens before the cutoff.

    This is a k-nearest-neighbour model where `neighbours` is k: the number of similar artists
    scored for each played artist. See docs/jobs.md for its effect on the hit rate.
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(
        has_valid_ts_and_fields("userid", "artist")
    )
    return recommend(listens.filter(F.col("ts") < epoch_ms(cutoff)), count, neighbours)


def frequent_artist_sets(
    spark: SparkSession,
    data_dir: str,
    support_denominator: int = FREQUENT_ONE_IN,
    min_sessions: int = FREQUENT_MIN_SESSIONS,
) -> DataFrame:
    """Find artist sets that co-occur in at least 0.5% of sessions (by default), for use in mixes.

    Infrequent artists cannot belong to a frequent itemset, so they are pruned before baskets are
    built. This caps the largest basket at `support_denominator` times the mean basket size.
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(has("sessionid", "artist"))
    session_artists = materialize(listens.select("sessionid", "artist").distinct())
    n_baskets = session_artists.select("sessionid").distinct().count()
    min_count = max(min_sessions, -(-n_baskets // support_denominator))

    frequent = (
        session_artists.groupBy("artist")
        .count()
        .filter(F.col("count") >= min_count)
        .select("artist")
    )
    sessions = skew_safe_join(
        session_artists, stage(frequent), ["artist"], "semi"
    ).groupBy("sessionid")
    baskets = sessions.agg(F.collect_list("artist").alias("items")).select("items")
    baskets = materialize(baskets.filter(F.size("items") > 1))
    n_multi_artist = baskets.count()
    if n_multi_artist < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # Subtract 0.5 so that floating-point error cannot shift the support threshold.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_multi_artist,
            numPartitions=task_count(spark),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), "|").alias("artists"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_sessions"),
        F.try_divide("freq", F.lit(n_baskets)).alias("support"),
    )
