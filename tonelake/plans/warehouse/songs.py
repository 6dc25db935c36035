"""The song catalogue and the star schema of listens."""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import SONG_KEY, has, plausible_duration
from tonelake.functions.numbers import fingerprint
from tonelake.functions.text import name_key
from tonelake.functions.times import is_valid_time
from tonelake.operators.rows import distinct_events
from tonelake.session import run_concurrently
from tonelake.sources.tables import read_feed
from tonelake.storage.lake import Lake

LOCATION_COLUMNS = ["state", "city", "zip"]
_MEASURES = ["ts", "userid", "sessionid", "duration"]


def song_catalog(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build a song catalogue from listens, merging spellings that differ only in case or spaces.

    Each song uses its most frequent spelling and plausible duration. Ties resolve to the
    smallest value.
    """
    keys = {"artist_key": name_key("artist"), "song_key": name_key("song")}
    listens = read_feed(spark, data_dir, LISTENS).filter(has(*SONG_KEY))
    valid_listens = listens.filter((F.trim("artist") != "") & (F.trim("song") != ""))
    variants = valid_listens.groupBy(
        *SONG_KEY, plausible_duration().alias("duration")
    ).count()

    # Use grouping sets to count spellings and durations in a single pass.
    grouping_sets = [[*keys, *SONG_KEY], [*keys, "duration"]]
    grouped = variants.withColumns(keys).groupingSets(
        grouping_sets, *keys, *SONG_KEY, "duration"
    )
    counts = grouped.agg(F.sum("count").alias("rows"))

    def most_frequent(*columns: str) -> Column:
        return F.min(F.when(has(*columns), F.struct(-F.col("rows"), *columns)))

    catalog = counts.groupBy(*keys).agg(
        *(most_frequent(*SONG_KEY)[name].alias(name) for name in SONG_KEY),
        F.count("artist").alias("n_spellings"),
        F.sum(F.when(has("artist"), F.col("rows"))).alias("n_rows"),
        most_frequent("duration")["duration"].alias("duration"),
    )
    return Lake(spark, lake_root).publish("song_catalog", catalog)


def publish_dimension(
    lake: Lake, facts: DataFrame, name: str, columns: list[str]
) -> tuple[DataFrame, Column]:
    """Publish the distinct values of `columns` as a dimension; return it and its key expression.

    Surrogate keys are hashes, so they are stable across runs and can be added to facts without a
    join. On a hash collision, retry with the next seed.
    """
    distinct_values = facts.select(*columns).distinct()
    for seed in count():
        surrogate_key = fingerprint(*columns, seed=seed).alias(f"{name}_id")
        dimension = lake.publish(
            f"star/{name}s", distinct_values.select(surrogate_key, *columns)
        )
        if dimension.groupBy(f"{name}_id").count().filter(F.col("count") > 1).isEmpty():
            return dimension, surrogate_key


def listen_star_schema(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the listens fact table with song and place dimensions, and return them joined."""
    lake = Lake(spark, lake_root)
    listens = read_feed(spark, data_dir, LISTENS).filter(is_valid_time())
    build_dimension = partial(publish_dimension, lake, listens)
    (songs, song_id), (places, place_id) = run_concurrently(
        spark,
        [
            partial(build_dimension, "song", SONG_KEY),
            partial(build_dimension, "place", LOCATION_COLUMNS),
        ],
    )
    facts = lake.publish(
        "star/listens", distinct_events(listens, *_MEASURES, song_id, place_id)
    )
    joined = facts.join(songs, "song_id").join(places, "place_id")
    return joined.select(
        *_MEASURES, "song_id", *SONG_KEY, "place_id", *LOCATION_COLUMNS
    )
