"""Detect the first time each user listens to an artist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonelake.feeds import LISTENS
from tonelake.functions.events import has, has_valid_ts_and_fields
from tonelake.functions.payload import decode_fields
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import union_all
from tonelake.sources.messages import file_stream
from tonelake.sources.tables import read_feed
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import cached
from tonelake.streaming.views.base import LiveView

_USER_ARTIST_KEYS = ["userid", "artist"]
_SCHEMA = "userid bigint, artist string, first_ts bigint, is_new_user boolean"


def _get_earliest_discoveries(discoveries: DataFrame) -> DataFrame:
    return discoveries.groupBy(*_USER_ARTIST_KEYS, "is_new_user").agg(
        F.min("first_ts").alias("first_ts")
    )


def _with_user_level_rows(pairs_df: DataFrame) -> DataFrame:
    """Add a copy of each row with a null artist, which serves as the user-level key."""
    return pairs_df.withColumn("artist", F.explode(F.array("artist", F.lit(None))))


class ArtistDiscoveries(LiveView):
    """User-artist pairs that appear in the stream but not in a static listening history.

    The first batch loads the distinct historical pairs into Spark's state store. Later batches
    need only one state lookup per pair and per user, and read neither the history nor the table.
    """

    name = "artist_discoveries"
    feeds = (LISTENS,)

    def __init__(self, lake: Lake):
        super().__init__(
            KeyedTable(lake.table(self.name, _SCHEMA), _get_earliest_discoveries)
        )
        history_schema = StructType.fromDDL("userid bigint, artist string")
        self._heard = lake.published(f"{self.name}_history", history_schema)

    def load_history(self, spark: SparkSession, history_dir: str) -> None:
        if not self._heard.exists():
            listens_df = read_feed(spark, history_dir, LISTENS).filter(has("userid"))
            self._heard.replace(
                _with_user_level_rows(listens_df.select(*_USER_ARTIST_KEYS)).distinct()
            )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        live_df = decode_fields(messages_df, LISTENS, *_USER_ARTIST_KEYS, "ts").filter(
            has_valid_ts_and_fields(*_USER_ARTIST_KEYS)
        )
        reader = file_stream(messages_df.sparkSession).schema(self._heard.schema)
        history_df = reader.parquet(self._heard.path)
        grouped = union_all([_with_user_level_rows(live_df), history_df]).groupBy(
            *_USER_ARTIST_KEYS
        )
        return grouped.agg(
            F.min("ts").alias("first_ts"), F.every(F.isnotnull("ts")).alias("is_new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("is_new")) as new_df:
            new_users_df = new_df.filter(F.isnull("artist")).select(
                "userid", F.lit(True).alias("is_new_user")
            )
            discoveries = skew_safe_join(
                new_df.filter(has("artist")), new_users_df, ["userid"], "left"
            )
            self.table.upsert(discoveries.fillna({"is_new_user": False}), batch_id)


def stream_artist_discoveries(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Detect streamed listens whose artist is not in the user's listening history.

    `is_new_user` flags users with no listening history at all.
    """
    return ArtistDiscoveries.replay(spark, data_dir, lake_root)
