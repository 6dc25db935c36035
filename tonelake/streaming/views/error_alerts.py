"""Alerts for time windows with a high server error rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import PAGE_VIEWS
from tonelake.functions.events import has, is_server_error
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import HOUR_MS, MINUTE_MS, is_near_arrival, period_start
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import cached
from tonelake.streaming.views.base import LiveView

WINDOW_MS = 10 * MINUTE_MS
STALE_AFTER_MS = HOUR_MS

# Alert when a window has at least 2 errors and an error rate of at least 1 in 20 (5%).
MIN_ERRORS = 2
ALERT_RATE_DENOMINATOR = 20

_SCHEMA = (
    "window_start timestamp, n_requests bigint, n_errors bigint, error_rate double"
)


class ErrorAlerts(LiveView):
    """Error rate alerts, at most one per ten-minute tumbling window.

    An alert is retracted if late successful requests bring the error rate below the threshold.

    The state store holds two counts per window, or 144 rows a day regardless of traffic. Requests
    are partially aggregated before the shuffle, so a few partitions are enough on any cluster.
    """

    name = "error_alerts"
    feeds = (PAGE_VIEWS,)
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, lake: Lake):
        super().__init__(lake.table(self.name, _SCHEMA))

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        page_views_df = decode_fields(
            messages_df, PAGE_VIEWS, "ts", "status", keep=["broker_time"]
        )
        return (
            page_views_df.filter(has("status") & is_near_arrival(STALE_AFTER_MS))
            .groupBy(period_start("ts", WINDOW_MS).alias("window_start"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(is_server_error()).alias("n_errors"),
            )
            .withColumn("error_rate", F.col("n_errors") / F.col("n_requests"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        n_errors = F.col("n_errors")
        n_requests = F.col("n_requests")
        should_alert = (n_errors >= MIN_ERRORS) & (
            n_errors * ALERT_RATE_DENOMINATOR >= n_requests
        )
        with cached(batch_df) as updates_df:
            unchanged_df = self.table.read().join(updates_df, "window_start", "anti")
            self.table.replace(
                unchanged_df.unionByName(updates_df.filter(should_alert)), batch_id
            )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return alerts for ten-minute windows with at least 2 server errors and a rate of 5% or more.

    Requests whose event time is more than an hour from their arrival time are excluded as stale.
    """
    return ErrorAlerts.replay(spark, data_dir, lake_root)
