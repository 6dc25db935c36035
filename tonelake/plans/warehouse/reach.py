"""Daily HyperLogLog sketches that can be merged to estimate an artist's reach over any period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import has_valid_ts_and_fields
from tonelake.functions.times import utc_date, week_start
from tonelake.sources.tables import read_feed
from tonelake.storage.lake import Lake

# HyperLogLog with 2^13 registers: at most 8 KiB per sketch, and a standard error of about 1.2%.
SKETCH_BITS = 13


def daily_audience_sketches(listens: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct listeners per artist and day."""
    valid_listens = listens.filter(has_valid_ts_and_fields("artist", "userid"))
    by_artist_day = valid_listens.groupBy("artist", utc_date().alias("event_date"))
    return by_artist_day.agg(F.hll_sketch_agg("userid", SKETCH_BITS).alias("audience"))


def weekly_and_total_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's weekly and all-time (null `week_start`) distinct listeners."""
    with_week = sketches.withColumn("week_start", week_start("event_date"))
    by_period = with_week.groupingSets(
        [["artist", "week_start"], ["artist"]], "artist", "week_start"
    )
    return by_period.agg(
        F.count("*").cast("int").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("listeners"),
    )


def approx_artist_listeners(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish daily audience sketches and merge them to estimate weekly and all-time reach."""
    sketches = daily_audience_sketches(read_feed(spark, data_dir, LISTENS))
    published = Lake(spark, lake_root).publish(
        "artist_audiences", sketches, ["event_date"]
    )
    return weekly_and_total_reach(published)
