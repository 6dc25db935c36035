"""Audience reports by region, segment and listener."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import has, has_valid_ts_and_fields, total_listen_seconds
from tonelake.functions.text import normalize_label, device_platform
from tonelake.functions.times import utc_date
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import distinct_events
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import materialize


def _top_artist_agg() -> Column:
    """Return an aggregate for the `artist` with the highest `count`; ties sort by name ascending."""
    sort_key = F.when(has("artist"), F.struct(-F.col("count"), "artist"))
    return F.min(sort_key)["artist"].alias("top_artist")


def listening_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays, listeners, listening hours and the top artist by city, by state and overall.

    `scope` distinguishes subtotal rows from groups whose city or state is null.
    """
    listens = read_feed(spark, data_dir, LISTENS)
    plays = distinct_events(listens, "state", "city", "userid", "artist", "duration")
    rollup_level = F.grouping("state") + F.grouping("city")
    scope = F.lit(["city", "state", "total"])[rollup_level].alias("scope")
    region_key = ["scope", "state", "city"]

    # The rollup triples its input rows, so pre-aggregate by city and user.
    user_totals = plays.groupBy("state", "city", "userid").agg(
        F.count("*").alias("plays"), total_listen_seconds().alias("seconds")
    )
    totals = user_totals.rollup("state", "city").agg(
        scope,
        F.sum("plays").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        (F.sum("seconds") / 3600).alias("listen_hours"),
    )
    grouping_sets = [["artist", "state", "city"], ["artist", "state"], ["artist"]]
    city_counts = plays.groupBy(*grouping_sets[0]).count()
    artist_counts = city_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        scope, F.sum("count").alias("count")
    )
    top_artists = artist_counts.groupBy(*region_key).agg(_top_artist_agg())
    report = skew_safe_join(totals, top_artists, region_key)
    return report.select(
        *region_key, "plays", "listeners", "listen_hours", "top_artist"
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and listeners by level, gender and device platform, with all subtotals.

    Rolled-up dimensions are null; missing values are labelled `unknown`.
    """
    dimensions = {
        "level": "level",
        "gender": "gender",
        "platform": device_platform("useragent"),
    }
    labels = [
        F.ifnull(F.nullif(normalize_label(value), F.lit("")), F.lit("unknown")).alias(
            name
        )
        for name, value in dimensions.items()
    ]
    plays = distinct_events(read_feed(spark, data_dir, LISTENS), *labels, "userid")
    user_counts = plays.groupBy(*dimensions, "userid").count()
    measures = [
        F.sum("count").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
    ]
    cube = materialize(user_counts.cube(*dimensions).agg(*measures))
    return cube.withColumn(
        "play_share", F.col("plays") / cube.agg(F.max("plays")).scalar()
    )


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's totals, top artist and longest streak of consecutive active days."""
    listens = read_feed(spark, data_dir, LISTENS).filter(
        has_valid_ts_and_fields("userid")
    )
    plays = distinct_events(listens, "userid", "artist", utc_date().alias("day"))
    artist_counts_by_user = plays.groupBy("userid", "artist").count().groupBy("userid")
    totals = artist_counts_by_user.agg(
        F.sum("count").alias("plays"),
        F.count("artist").alias("n_artists"),
        _top_artist_agg(),
    )

    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("userid").orderBy("day"))
    user_days = (
        plays.select("userid", "day")
        .distinct()
        .withColumn("run", F.date_sub("day", row_number))
    )
    streaks = user_days.groupBy("userid", "run").agg(
        F.count("*").cast("int").alias("length"), F.min("day").alias("start")
    )
    streak_stats = streaks.groupBy("userid").agg(
        F.sum("length").cast("int").alias("active_days"),
        F.max("length").alias("longest_streak"),
        F.min(F.struct(-F.col("length"), "start"))["start"].alias("streak_start"),
    )
    count_columns = ["plays", "n_artists", "active_days"]
    recaps = totals.join(streak_stats, "userid")
    return recaps.select(
        "userid", *count_columns, "top_artist", "longest_streak", "streak_start"
    )
