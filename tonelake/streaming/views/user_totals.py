"""Running listening totals per user."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonelake.feeds import LISTENS
from tonelake.functions.events import has, has_valid_ts_and_fields, total_listen_seconds
from tonelake.operators.rows import first_per_group
from tonelake.sources.tables import feed_rewrites, follow_feed
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.streaming.app import StreamApp
from tonelake.streaming.views.base import LiveView

_SCHEMA = (
    "userid bigint, plays bigint, listen_seconds double, last_ts bigint, last_artist string, "
    "last_song string"
)


class TableRewrittenError(RuntimeError):
    """A stream's source table was backfilled or compacted while the stream was running."""


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per user, ordering by `plays` since every update increases it."""
    return first_per_group(totals, ["userid"], [F.desc("plays")])


class UserTotals(LiveView):
    """Totals streamed from the listen table rather than the topic, with one state row per user.

    A backfill or compaction rewrites rows that may already have been counted. The view then fails
    before committing incorrect totals, and recomputes them from the full table on restart.
    """

    name = "user_totals"
    feeds = (LISTENS,)

    def __init__(self, lake: Lake):
        super().__init__(KeyedTable(lake.table(self.name, _SCHEMA), _get_latest_totals))

    def start(self, app: StreamApp, history_dir: str | None = None) -> StreamingQuery:
        source_args = (app.lake.spark, history_dir or app.lake.root, LISTENS)
        self._count_rewrites = partial(feed_rewrites, *source_args)
        self._rewrites, target_table = self._count_rewrites(), self.table.table
        if target_table.current().notes.get("rewrites", 0) != self._rewrites:
            target_table.start_over(rewrites=self._rewrites)
        self.table.consolidate()
        stream_name = f"views/{self.name}" + (
            f"_{self._rewrites}" if self._rewrites else ""
        )
        return app.start(stream_name, self.sink(follow_feed(*source_args)), self.table)

    def prepare(self, listens: DataFrame) -> DataFrame:
        play = F.struct(
            *(F.col(name).alias(f"last_{name}") for name in ("ts", "artist", "song"))
        )
        by_user = listens.filter(has("userid")).groupBy("userid")
        totals = by_user.agg(
            F.count("*").alias("plays"),
            total_listen_seconds().alias("listen_seconds"),
            F.max(F.when(has_valid_ts_and_fields("artist", "song"), play)).alias(
                "last"
            ),
        )
        return totals.select("userid", "plays", "listen_seconds", "last.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._count_rewrites() != self._rewrites:
            raise TableRewrittenError(
                f"start {self.name} again to count the rewritten listens"
            )
        self.table.upsert(batch, batch_id)


def stream_user_totals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the listen table to track each user's play count, seconds listened and last song."""
    return UserTotals.replay(spark, data_dir, lake_root)
