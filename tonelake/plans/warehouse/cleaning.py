"""Clean the raw feeds: normalise text, null out invalid values and deduplicate rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.functions.events import has_valid_coordinates, plausible_duration
from tonelake.functions.text import normalize_text
from tonelake.functions.times import is_valid_time, utc_date
from tonelake.operators.rows import union_all
from tonelake.session import run_concurrently
from tonelake.sources.tables import read_feeds
from tonelake.storage.lake import Lake

_CASE_NORMALIZERS = {"level": F.lower, "page": F.lower, "state": F.upper}
_OVERVIEW_COLUMNS = """
    feed ts sessionid iteminsession userid level page city state lon lat artist song duration
    n_copies
""".split()


def rejection_reason() -> Column:
    """Return a reason code for rows missing session fields or a valid timestamp, otherwise null."""
    return (
        F.when(F.isnull("sessionid"), "no_session")
        .when(F.isnull("iteminsession"), "no_item")
        .when(F.isnull("ts") | ~is_valid_time(), "no_time")
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Clean and then deduplicate a feed's valid rows, counting occurrences in `n_copies`.

    Text and label casing are normalised. Implausible durations are set to null, as are
    coordinates that are out of range or equal to (0, 0).
    """
    string_columns = [name for name, dtype in events.dtypes if dtype == "string"]
    expressions = {
        name: normalize_text(_CASE_NORMALIZERS.get(name, F.col)(name))
        for name in string_columns
    }
    has_location = has_valid_coordinates() & ((F.col("lon") != 0) | (F.col("lat") != 0))
    expressions |= {name: F.when(has_location, F.col(name)) for name in ("lon", "lat")}
    if "duration" in events.columns:
        expressions["duration"] = plausible_duration()
    valid_events = events.filter(rejection_reason().isNull()).withColumns(expressions)
    return valid_events.groupBy(*events.columns).agg(F.count("*").alias("n_copies"))


def clean_feed_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish a cleaned table per feed, quarantine rejected rows and return the cleaned rows.

    `clean/FEED` keeps all columns and is partitioned by date. `clean/rejected` holds the
    unmodified rejected rows with their `feed` and `reason`. Reruns overwrite these tables.
    """
    lake = Lake(spark, lake_root)
    feeds = read_feeds(spark, data_dir)

    def publish_feed(name: str) -> DataFrame:
        cleaned = clean_events(feeds[name]).withColumn("event_date", utc_date())
        return lake.publish(f"clean/{name}", cleaned, ["event_date"]).withColumn(
            "feed", F.lit(name)
        )

    all_events = union_all(
        events.withColumn("feed", F.lit(name)) for name, events in feeds.items()
    )
    rejected = all_events.withColumn("reason", rejection_reason()).dropna(
        subset="reason"
    )
    writes = [partial(lake.publish, "clean/rejected", rejected, ["feed"])]
    _, *tables = run_concurrently(
        spark, writes + [partial(publish_feed, name) for name in feeds]
    )
    return union_all(tables).select(*_OVERVIEW_COLUMNS)
