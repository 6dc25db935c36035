"""Audits of data lake files: inventory, storage usage and small files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import FEEDS
from tonelake.functions.numbers import ceil_div
from tonelake.functions.paths import is_hidden, parent_path, path_prefixes
from tonelake.functions.times import HOUR_MS
from tonelake.plans.ingestion.landing import land_recorded_messages
from tonelake.sources.listing import DIRECTORY, FILE, list_tree
from tonelake.sources.tables import read_file_export
from tonelake.storage.lake import Lake
from tonelake.storage.layout import TARGET_FILE_BYTES
from tonelake.storage.versioned import VersionedTable

# Captures the table, date and hour from a partition directory path.
_HOUR_PARTITION_PATTERN = r"([^/]+)/date=(\d{4}-\d\d-\d\d)/hour=(\d\d?)\z"


def build_inventory(lake: Lake) -> DataFrame:
    """Recursively list the lake root, save the listing to `_inventory`, and return it."""
    listing = list_tree(lake.spark, lake.root)
    table = VersionedTable(lake.spark, lake.path("_inventory"), listing.schema)
    table.replace(listing.hint("rebalance"))
    return table.read()


def summarise_directories(listing: DataFrame) -> DataFrame:
    """Summarise the direct children and recursive file count of each directory in a listing."""
    child_counts = listing.groupBy(parent_path("path").alias("parent")).agg(
        F.count_if(F.col("kind") == DIRECTORY).alias("directories"),
        F.count_if(F.col("kind") == FILE).alias("files"),
    )
    is_direct = F.col("path") == F.col("parent")
    ancestors = child_counts.withColumn("path", F.explode(path_prefixes("parent")))
    totals = ancestors.groupBy("path").agg(
        F.sum(F.when(is_direct, F.col("directories"))).alias("n_directories"),
        F.bool_or(is_direct & (F.col("files") > 0)).alias("has_files"),
        F.sum("files").alias("n_files"),
    )
    directories = listing.filter(F.col("kind") == DIRECTORY).select("path")
    defaults = {"n_directories": 0, "has_files": False, "n_files": 0}
    return directories.join(totals, "path", "left").fillna(defaults)


def lake_inventory(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land all feeds, build the file inventory, and summarise each data directory.

    The stored inventory contains every entry. The summary excludes checkpoints and hidden paths,
    but includes empty directories.
    """
    listing = build_inventory(
        land_recorded_messages(spark, data_dir, lake_root, *FEEDS)
    )
    is_checkpoint = F.substring_index("path", "/", 1) == "checkpoints"
    return summarise_directories(listing.filter(~is_checkpoint & ~is_hidden("path")))


def lake_usage_by_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file and byte totals for every directory in a storage export.

    Files are pre-aggregated by parent directory, so only those totals roll up to the ancestors.
    """
    file_stats = read_file_export(spark, data_dir).select(
        parent_path("file_path").alias("parent"),
        F.lit(1).alias("n_files"),
        F.col("size_bytes").alias("total_bytes"),
        F.col("size_bytes").alias("largest_bytes"),
        F.col("modified_at").alias("last_modified"),
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_files", "total_bytes")]
    agg_exprs += [
        F.max(name).alias(name) for name in ("largest_bytes", "last_modified")
    ]
    non_root_prefixes = F.filter(
        path_prefixes("parent"), lambda prefix: F.length(prefix) > 1
    )
    directory = F.explode(F.array_prepend(non_root_prefixes, "/"))
    ancestors = (
        file_stats.groupBy("parent").agg(*agg_exprs).withColumn("directory", directory)
    )
    depth = F.when(F.col("directory") == "/", 0).otherwise(
        F.regexp_count("directory", F.lit("/"))
    )
    return ancestors.groupBy("directory", depth.alias("depth")).agg(*agg_exprs)


def _data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-hidden bronze Parquet files in the export, each with its `directory`."""
    path = F.col("file_path")
    is_data = path.startswith("/bronze/") & path.endswith(".parquet") & ~is_hidden(path)
    files = read_file_export(spark, data_dir).filter(is_data)
    return files.withColumn("directory", parent_path(path))


def small_file_partitions(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find partitions with too many files for their size, and how many compaction would save."""
    total_bytes = F.sum("size_bytes")
    data_files = _data_files(spark, data_dir)
    partition_stats = data_files.groupBy("directory").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        total_bytes.alias("total_bytes"),
        F.greatest(ceil_div(total_bytes, target_bytes), F.lit(1)).alias("target_files"),
    )
    files_saved = F.col("n_files") - F.col("target_files")
    return partition_stats.withColumn("files_saved", files_saved).filter(
        files_saved > 0
    )


def partition_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from the end of a partition's hour to its last write, to schedule compaction.

    `hours_after` is rounded up. `settled_share` is the cumulative share of the table's hourly
    partitions that received no more late events after that many hours.
    """
    table, date, hour = (
        F.regexp_extract("directory", _HOUR_PARTITION_PATTERN, n) for n in (1, 2, 3)
    )
    end_hour = F.unix_date(date.try_cast("date")) * 24 + hour.try_cast("long") + 1
    last_write = F.max(F.unix_millis("modified_at")).alias("last_ms")
    partitions = _data_files(spark, data_dir).groupBy("directory").agg(last_write)
    delay_hours = F.greatest(ceil_div("last_ms", HOUR_MS) - end_hour, F.lit(0)).alias(
        "hours_after"
    )
    by_delay = partitions.filter(end_hour.isNotNull()).groupBy(
        table.alias("table_name"), delay_hours
    )

    table_window = Window.partitionBy("table_name")
    n_partitions = F.sum("n_partitions")
    share = n_partitions.over(table_window.orderBy("hours_after")) / n_partitions.over(
        table_window
    )
    return by_delay.agg(F.count("*").alias("n_partitions")).withColumn(
        "settled_share", share
    )
