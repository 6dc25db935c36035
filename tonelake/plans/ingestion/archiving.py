"""Jobs that archive recorded messages and read the archives back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.plans.ingestion.landing import all_landed_events
from tonelake.sources.messages import POSITION_COLUMNS
from tonelake.storage.lake import Lake
from tonelake.streaming.app import AVAILABLE_NOW, StreamApp, run_streams
from tonelake.streaming.archive import LosslessArchive, TextArchive
from tonelake.streaming.ingest import land_feeds


def archive_listens_csv(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Archive the raw listen messages as `key,value` CSV, and read the archive back."""
    app = StreamApp.replaying(spark, data_dir, lake_root)
    archive = TextArchive(app.lake, LISTENS.topic)
    run_streams([archive.start(app)])
    return archive.read()


def archive_topics_lossless(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Archive every topic byte for byte, restore it, and return each message's length and digest.

    The result can be compared with the broker's copy before retention removes it.
    """
    app = StreamApp.replaying(spark, data_dir, lake_root)
    archive = LosslessArchive(app.lake)
    run_streams([archive.start(app)])
    return archive.restore().select(
        *POSITION_COLUMNS,
        "broker_time",
        F.hex("msg_key").alias("key_hex"),
        F.length("msg_value").alias("value_bytes"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )


def rebuild_from_archive(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Test disaster recovery: rebuild all feeds from the archive and count rows per topic and day.

    The archive is brought up to date first. `target` is the root of the rebuilt lake and defaults
    to a new scratch directory.
    """
    app = StreamApp.replaying(spark, data_dir, lake_root)
    archive = LosslessArchive(app.lake)
    run_streams([archive.start(app)])
    rebuilt_lake = Lake(spark, target)
    land_feeds(StreamApp(archive.source, rebuilt_lake, AVAILABLE_NOW))
    by_day = all_landed_events(rebuilt_lake).groupBy("topic", "date")
    return by_day.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("userId").alias("n_users"),
        F.max("event_time").alias("last_time"),
    )
