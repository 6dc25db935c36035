"""The most played artists in one-hour sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import has
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import HOUR_MS, is_near_arrival, utc_date
from tonelake.operators.rows import top_per_group
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.streaming.views.base import LiveView

TOP_N = 5
STALE_AFTER_MS = HOUR_MS
_SCHEMA = "window_start timestamp, artist string, plays bigint, window_date date"


def _sum_plays(counts: DataFrame) -> DataFrame:
    keys = ["window_date", "window_start", "artist"]
    return counts.groupBy(*keys).agg(F.sum("plays").alias("plays"))


class TrendingArtists(LiveView):
    """Play counts per artist in one-hour windows that slide every 15 minutes.

    Counts are kept for all artists, since late data can move any of them into the top N.
    """

    name = "trending_artists"
    feeds = (LISTENS,)

    def __init__(self, lake: Lake):
        table = lake.table(self.name, _SCHEMA, ["window_date"])
        super().__init__(KeyedTable(table, _sum_plays))

    def prepare(self, messages: DataFrame) -> DataFrame:
        listens = decode_fields(messages, LISTENS, "ts", "artist", keep=["broker_time"])
        return listens.filter(has("artist") & is_near_arrival(STALE_AFTER_MS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        window = F.window(F.timestamp_millis("ts"), "1 hour", "15 minutes")
        counts = batch.groupBy(window, "artist").agg(F.count("*").alias("plays"))
        start = F.col("window.start")
        window_cols = {
            "window_start": start,
            "window_date": utc_date(F.unix_millis(start)),
        }
        self.table.upsert(counts.withColumns(window_cols), batch_id)

    def read(self) -> DataFrame:
        counts = self.table.read()
        order_by = [F.desc("plays"), "artist"]
        top_artists = top_per_group(
            counts, ["window_start"], order_by, TOP_N, "chart_rank"
        )
        return top_artists.select("window_start", "chart_rank", "artist", "plays")


def stream_trending_artists(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rank the five most played artists in each one-hour window, sliding every 15 minutes.

    Listens whose event time is more than an hour from their arrival time are dropped as stale.
    """
    return TrendingArtists.replay(spark, data_dir, lake_root)
