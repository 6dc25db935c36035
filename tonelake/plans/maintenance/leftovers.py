"""Find orphan files that no table in the lake references.

This library never deletes data. The list is intended for the storage owner's retention tool, which
should allow a grace period for active readers to finish.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelake.functions.paths import is_hidden, parent_path
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import union_all
from tonelake.sources.listing import FILE, list_tree
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.lake import VERSIONS_FOLDER, Lake
from tonelake.storage.sink_log import data_files
from tonelake.storage.versioned import Version, latest_version

# Matches a file in a versioned table. Captures the table, the write or commit directory, its
# version number, and the partition directories.
_VERSIONED_FILE = r"\A(.+)/((?:write=v|_commits/\d+/)(\d+)[^/]*)/?((?:[^/=]+=[^/]+/)*)"

# Matches a batch file in Spark's file sink metadata log. Captures the sink's output directory.
_SINK_RECORD = r"\A(.+)/_spark_metadata/\d+(?:\.compact)?\z"

# Matches the table-relative part of a path: the partition directories and file name.
_WITHIN_TABLE = r"(?:/[^/=]+=[^/]+)*/[^/]+\z"


def find_orphan_files(lake: Lake) -> DataFrame:
    """Return the `path`, `size_bytes` and `reason` for each file that no table references.

    `outdated` files belong to earlier versions or uncommitted writes. `unlogged` files are in a
    landed table's directory but not in its log: unless another program writes there, they were
    compacted, replaced, expired or left by a failed batch. Files from writes or batches that may
    still be in progress are excluded.
    """
    fs = FileSystem(lake.spark)
    listing = list_tree(lake.spark, lake.root)
    table_paths = listing.filter(F.col("path").endswith("/_commits")).select(
        parent_path("path")
    )
    versions = {
        table: latest_version(fs, lake.path(table))
        for (table,) in table_paths.collect()
    }
    files = listing.filter(F.col("kind") == FILE)
    superseded = files.filter(F.col("path").rlike(rf"\A{VERSIONS_FOLDER}/.+/former-"))
    orphans_by_reason = {
        "outdated": [_find_outdated_files(files, versions), superseded],
        "unlogged": _find_unlogged_files(files, lake),
    }
    return union_all(
        df.select("path", "size_bytes", F.lit(reason).alias("reason"))
        for reason, dfs in orphans_by_reason.items()
        for df in dfs
    )


def _find_outdated_files(
    files: DataFrame, versions: Mapping[str, Version]
) -> DataFrame:
    spark = files.sparkSession
    version_numbers = [(table, version.number) for table, version in versions.items()]
    live_partitions = [
        (table, write.folder, f"{partition}/".lstrip("/"))
        for table, version in versions.items()
        for write in version.writes
        for partition in write.partitions
    ]
    latest_versions = spark.createDataFrame(
        version_numbers, "table string, latest bigint"
    )
    referenced = spark.createDataFrame(
        live_partitions, "table string, folder string, partition string"
    )

    names = ["table", "folder", "number", "partition"]
    parts = {
        name: F.regexp_extract("path", _VERSIONED_FILE, n)
        for n, name in enumerate(names, 1)
    }
    versioned_files = skew_safe_join(
        files.withColumns(parts), latest_versions, ["table"]
    )
    file_version = F.col("number").try_cast("long")
    is_commit = F.col("folder").startswith("_commits")
    candidates = versioned_files.filter(
        file_version + is_commit.cast("int") <= F.col("latest")
    )
    return skew_safe_join(candidates, referenced, referenced.columns, "anti")


def _find_unlogged_files(files: DataFrame, lake: Lake) -> Iterator[DataFrame]:
    """For each file sink, yield the data files that predate its last batch and are not logged."""
    sink_dir = F.regexp_extract("path", _SINK_RECORD, 1)
    modified_us = F.unix_micros("modified_at")
    last_batches = (
        files.filter(sink_dir != "").groupBy(sink_dir).agg(F.max(modified_us))
    )
    for table, last_batch_us in last_batches.collect():
        is_data = F.col("path").startswith(f"{table}/") & ~is_hidden("path")
        candidates = files.filter(is_data & (modified_us < last_batch_us))
        listed_path, logged_path = (
            F.regexp_extract(c, _WITHIN_TABLE, 0) for c in ("path", "file_path")
        )
        yield candidates.join(
            data_files(lake.spark, lake.path(table)), listed_path == logged_path, "anti"
        )
