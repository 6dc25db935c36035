"""Song charts, artist charts and royalty shares."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import SONG_KEY, has_valid_ts_and_fields
from tonelake.functions.text import normalize_label
from tonelake.functions.times import utc_date, week_start
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import distinct_events, top_per_group
from tonelake.sources.tables import read_feed

CHART_LENGTH = 10


def daily_top_songs(
    spark: SparkSession, data_dir: str, chart_length: int = CHART_LENGTH
) -> DataFrame:
    """Rank each day's top songs (ten by default) by deduplicated play count.

    Ties are broken by listener count descending, then by artist and title.
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(
        has_valid_ts_and_fields(*SONG_KEY)
    )
    plays = distinct_events(
        listens, utc_date().alias("event_date"), *SONG_KEY, "userid"
    )
    song_counts = plays.groupBy("event_date", *SONG_KEY).agg(
        F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners")
    )
    sort_order = [F.desc("plays"), F.desc("listeners"), *SONG_KEY]
    chart = top_per_group(
        song_counts, ["event_date"], sort_order, chart_length, "chart_rank"
    )
    return chart.select("event_date", "chart_rank", *SONG_KEY, "plays", "listeners")


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists each week by distinct listeners, with the week-over-week rank change.

    Tied artists share a rank, so ranks are computed over the small set of distinct listener
    counts. This avoids sorting all of a week's artists in a single task.
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(
        has_valid_ts_and_fields("artist", "userid")
    )
    by_artist_week = listens.groupBy(
        week_start(utc_date()).alias("week_start"), "artist"
    )
    listener_counts = by_artist_week.agg(F.count_distinct("userid").alias("listeners"))

    join_keys = ["week_start", "listeners"]
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("listeners"))
    rank = (F.sum("count").over(rank_window) - F.col("count") + 1).cast("int")
    ranks = (
        listener_counts.groupBy(*join_keys)
        .count()
        .select(*join_keys, rank.alias("chart_rank"))
    )

    artist_window = Window.partitionBy("artist").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(artist_window))
    previous_rank = F.when(gap_days == 7, F.lag("chart_rank").over(artist_window))
    return skew_safe_join(listener_counts, ranks, join_keys).select(
        "week_start",
        "artist",
        "listeners",
        "chart_rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - F.col("chart_rank")).alias("places_gained"),
        gap_days.isNull().alias("is_new"),
    )


def artist_paid_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of paid plays as a basis for royalties.

    `pooled_share` weights every play equally (pro rata). `subscriber_share` weights every paying
    listener equally (user-centric), so a high-volume account cannot dominate.
    """
    listens = read_feed(spark, data_dir, LISTENS)
    paid_listens = listens.filter(
        has_valid_ts_and_fields("userid", "artist")
        & (normalize_label("level") == "paid")
    )
    month = F.trunc(utc_date(), "month").alias("month_start")
    user_month_key = ["month_start", "userid"]
    play_counts = (
        distinct_events(paid_listens, month, "userid", "artist")
        .groupBy(*user_month_key, "artist")
        .count()
    )

    user_totals = play_counts.groupBy(*user_month_key).agg(
        F.sum("count").alias("own_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("own_plays").alias("all_plays"), F.count("*").alias("subscribers")
    )
    by_artist_month = skew_safe_join(play_counts, user_totals, user_month_key).groupBy(
        "month_start", "artist"
    )
    artist_totals = by_artist_month.agg(
        F.sum("count").alias("plays"),
        F.sum(F.col("count") / F.col("own_plays")).alias("units"),
    )
    return skew_safe_join(artist_totals, monthly_totals, ["month_start"]).select(
        "month_start",
        "artist",
        "plays",
        (F.col("plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("units") / F.col("subscribers")).alias("subscriber_share"),
    )
