"""Sessionization of each user's page views into visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import PAGE_VIEWS
from tonelake.functions.events import SONG_PAGE, has
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import DAY_MS, MINUTE_MS, is_near_arrival, utc_date
from tonelake.operators.sequences import merge_spans
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.streaming.views.base import LiveView

INACTIVITY_GAP_MS = 30 * MINUTE_MS
STALE_AFTER_MS = DAY_MS
_SCHEMA = (
    "userid bigint, start_ts bigint, end_ts bigint, page_views bigint, song_requests bigint, "
    "event_date date"
)


def _merge_visits(spans: DataFrame, *keys: str) -> DataFrame:
    return merge_spans(spans, keys, INACTIVITY_GAP_MS, "page_views", "song_requests")


def _merge_daily_visits(spans: DataFrame) -> DataFrame:
    return _merge_visits(spans, "userid", "event_date")


class UserVisits(LiveView):
    """User visits, including those still open. A late page view can extend a visit or merge two.

    Stored visits are split at midnight UTC, so each date partition merges independently and a batch
    never reads the table. The few segments near midnight are merged at read time.
    """

    name = "user_visits"
    feeds = (PAGE_VIEWS,)

    def __init__(self, lake: Lake):
        table = lake.table(self.name, _SCHEMA, ["event_date"])
        super().__init__(KeyedTable(table, _merge_daily_visits))

    def prepare(self, messages: DataFrame) -> DataFrame:
        views = decode_fields(
            messages, PAGE_VIEWS, "ts", "userid", "page", keep=["broker_time"]
        )
        return views.filter(has("userid") & is_near_arrival(STALE_AFTER_MS)).select(
            "userid",
            utc_date().alias("event_date"),
            F.col("ts").alias("start_ts"),
            F.col("ts").alias("end_ts"),
            F.lit(1).alias("page_views"),
            F.col("page").eqNullSafe(SONG_PAGE).cast("int").alias("song_requests"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(_merge_daily_visits(batch), batch_id)

    def read(self) -> DataFrame:
        start, end = (F.pmod(name, F.lit(DAY_MS)) for name in ("start_ts", "end_ts"))
        near_midnight = (start < INACTIVITY_GAP_MS) | (
            end + INACTIVITY_GAP_MS >= DAY_MS
        )
        segments = self.table.read().drop("event_date")
        boundary_visits = _merge_visits(segments.filter(near_midnight), "userid")
        return segments.filter(~near_midnight).unionByName(boundary_visits)


def stream_user_visits(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Sessionize each user's live page views into visits with a 30-minute inactivity timeout.

    Page views whose event time is more than a day from their arrival time are dropped as stale.
    """
    return UserVisits.replay(spark, data_dir, lake_root)
