"""Incrementally refresh a stored report of plays per day and artist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import EVENT_KEY, has_valid_ts_and_fields
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import utc_date
from tonelake.operators.joins import find_new_rows
from tonelake.sources.tables import read_feed, read_messages
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import cached

_PLAY_COLUMNS = [*EVENT_KEY, "artist"]
_REPORT_KEY = ["event_date", "artist"]
_PLAY_SCHEMA = (
    "sessionid bigint, iteminsession int, ts bigint, artist string, event_date date"
)
_REPORT_SCHEMA = "event_date date, artist string, plays bigint"


def _extract_plays(listens: DataFrame) -> DataFrame:
    plays = (
        listens.filter(has_valid_ts_and_fields(*_PLAY_COLUMNS))
        .select(*_PLAY_COLUMNS)
        .distinct()
    )
    return plays.withColumn("event_date", utc_date())


def _count(plays: DataFrame) -> DataFrame:
    return plays.groupBy(*_REPORT_KEY).agg(F.count("*").alias("plays"))


class DailyArtistPlays:
    """Daily play counts per artist, backed by a ledger of counted plays for deduplication.

    Affected partitions are recomputed from the ledger rather than incremented, so a refresh that
    fails between the two table writes can be completed by rerunning it.
    """

    def __init__(self, lake: Lake):
        self.ledger = lake.table("counted_plays", _PLAY_SCHEMA, ["event_date"])
        self.report = lake.table("daily_artist_plays", _REPORT_SCHEMA, ["event_date"])

    def build(self, listens: DataFrame) -> None:
        """Rebuild the ledger and the report from scratch."""
        self.ledger.replace(_extract_plays(listens))
        self.report.replace(_count(self.ledger.read()))

    def refresh(self, listens: DataFrame) -> DataFrame:
        """Recompute the dates affected by `listens` and return the report with `plays_added`."""
        previous_report = self.report.read().withColumnRenamed("plays", "earlier")
        with cached(_extract_plays(listens)) as incoming:
            partitions = self.ledger.partitions_of(incoming)
            self.ledger.append(
                find_new_rows(incoming, self.ledger.read(partitions), _PLAY_COLUMNS)
            )
        self.report.replace_partitions(_count(self.ledger.read(partitions)), partitions)
        comparison = self.report.read().join(previous_report, _REPORT_KEY, "left")
        plays_added = F.col("plays") - F.zeroifnull("earlier")
        return comparison.select(
            *_REPORT_KEY, "plays", plays_added.alias("plays_added")
        )


def refresh_daily_artist_plays(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the daily artist play counts with new and late-arriving listen messages."""
    plays = DailyArtistPlays(Lake(spark, lake_root))
    if not plays.report.exists():
        plays.build(read_feed(spark, data_dir, LISTENS))
    messages = read_messages(spark, data_dir, LISTENS.topic)
    return plays.refresh(decode_fields(messages, LISTENS, *_PLAY_COLUMNS))
