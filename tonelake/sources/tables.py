"""Readers for the input tables of batch jobs.

A data directory contains exports named `NAME.parquet`, each a file or a directory. If it is a lake
root, missing exports fall back to the lake's landed tables, lossless archive and file listing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import FEEDS, Feed
from tonelake.sources.archived import LOSSLESS_FOLDER, ArchiveSource
from tonelake.sources.listing import FILE, list_tree
from tonelake.sources.messages import FileSource, file_stream, streamable_path
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LandedTable
from tonelake.storage.layout import conform_to_schema

DUMP_LINE_SCHEMA = "dump_id bigint, line_no bigint, csv_line string"
FILE_EXPORT_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


def _export_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _should_fall_back_to_lake(
    spark: SparkSession, lake_path: str, export_path: str
) -> bool:
    fs = FileSystem(spark)
    return not fs.exists(export_path) and fs.exists(lake_path)


def _find_landed_table(
    spark: SparkSession, data_dir: str, feed: Feed
) -> LandedTable | None:
    lake = Lake(spark, data_dir)
    use_lake = _should_fall_back_to_lake(
        spark, lake.landing_path(feed.table), _export_path(data_dir, feed.topic)
    )
    return lake.landed(feed) if use_lake else None


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's historical events, with lowercase column names and 64-bit IDs."""
    if table := _find_landed_table(spark, data_dir, feed):
        return conform_to_schema(table.read(), feed.history_schema)
    return spark.read.schema(feed.history_schema).parquet(
        _export_path(data_dir, feed.topic)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the historical events of all feeds, keyed by topic."""
    return {feed.topic: read_feed(spark, data_dir, feed) for feed in FEEDS}


def follow_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's existing and newly appended events, with the same schema as `read_feed`."""
    if table := _find_landed_table(spark, data_dir, feed):
        return conform_to_schema(table.follow(), feed.history_schema)
    export_path = streamable_path(spark, _export_path(data_dir, feed.topic))
    return file_stream(spark).schema(feed.history_schema).parquet(export_path)


def feed_rewrites(spark: SparkSession, data_dir: str, feed: Feed) -> int:
    """Count a feed table's backfills and compactions, each of which redelivers rows to streams."""
    table = _find_landed_table(spark, data_dir, feed)
    return table.version().rewrites if table else 0


def recorded_source(spark: SparkSession, data_dir: str) -> FileSource:
    """Return a streaming source for the recorded broker messages."""
    export_path = _export_path(data_dir, "topic_messages")
    archive_path = f"{data_dir}/{LOSSLESS_FOLDER}"
    return (
        ArchiveSource(archive_path)
        if _should_fall_back_to_lake(spark, archive_path, export_path)
        else FileSource(export_path)
    )


def read_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read recorded broker messages for the given topics, or all topics if none are given."""
    return recorded_source(spark, data_dir).scan(spark, topics)


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the listen topic's legacy CSV dumps."""
    return spark.read.schema(DUMP_LINE_SCHEMA).parquet(
        _export_path(data_dir, "listen_archive")
    )


def read_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake's file inventory: one row per file, with its path from the lake root."""
    export_path = _export_path(data_dir, "lake_files")
    if _should_fall_back_to_lake(spark, f"{data_dir}/bronze", export_path):
        files_df = list_tree(spark, data_dir).filter(F.col("kind") == FILE)
        file_path = F.concat(F.lit("/"), "path").alias("file_path")
        return files_df.select(file_path, "size_bytes", "modified_at")
    return spark.read.schema(FILE_EXPORT_SCHEMA).parquet(export_path)
