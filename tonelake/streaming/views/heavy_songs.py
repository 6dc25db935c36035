"""Approximate heavy-hitter songs in the listen stream, tracked with a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import SONG_KEY, has
from tonelake.functions.payload import decode_fields
from tonelake.storage.lake import Lake
from tonelake.streaming.views.base import LiveView

MAX_COUNTERS = 2_000
MIN_FREQUENCY_DENOMINATOR = 1_000


class HeavyHitterSongs(LiveView):
    """A mergeable Misra-Gries sketch (Agarwal et al., "Mergeable Summaries", 2012).

    Counts are never overestimated, and are underestimated by at most `total / (max_counters + 1)`.
    The table stores the counters plus one row with a null song key for the exact total play count.
    """

    name = "heavy_songs"
    feeds = (LISTENS,)

    def __init__(self, lake: Lake, max_counters: int = MAX_COUNTERS):
        super().__init__(
            lake.table(self.name, "artist string, song string, plays bigint")
        )
        self._counters = max_counters

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_fields(messages, LISTENS, *SONG_KEY).filter(has(*SONG_KEY))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupingSets([SONG_KEY, []], *SONG_KEY).agg(
            F.count("*").alias("plays")
        )
        groups = counts.unionByName(self.table.read()).groupBy(*SONG_KEY)
        is_total = F.isnull("artist")

        # Take the total row, the retained counters and the next largest, which sets the decrement.
        limit = self._counters + 2
        ranked = groups.agg(F.sum("plays").alias("plays")).orderBy(
            is_total.desc(), F.desc("plays")
        )
        w = Window.partitionBy()
        decrement = F.when(
            F.count("*").over(w) == limit, F.min("plays").over(w)
        ).otherwise(0)
        adjusted_plays = F.col("plays") - F.when(is_total, 0).otherwise(decrement)
        sketch = (
            ranked.limit(limit)
            .withColumn("plays", adjusted_plays)
            .filter(F.col("plays") > 0)
        )
        self.table.replace(sketch, batch_id)

    def read(self) -> DataFrame:
        total = F.max("plays").over(Window.partitionBy())
        songs = self.table.read().withColumn("total_plays", total).filter(has("artist"))
        return songs.filter(
            F.col("plays") * MIN_FREQUENCY_DENOMINATOR >= F.col("total_plays")
        )


def approx_heavy_songs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track the stream's most played songs in a sketch that does not grow with the catalogue.

    Every song with at least 0.15% of all plays is reported, and none with less than 0.1%. Counts
    are underestimated by at most 0.05% of `total_plays`.
    """
    return HeavyHitterSongs.replay(spark, data_dir, lake_root)
