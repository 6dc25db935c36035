"""Recursive directory listing, distributed across the executors.

Spark's file index is held in driver memory and omits empty directories, empty files and metadata
files. An inventory must include those and scale to a lake of any size.
"""

import logging
import math
from collections import deque
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonelake.operators.rows import union_all
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.scratch import materialize

FILE = "File"
DIRECTORY = "Directory"
FOLDERS_PER_TASK = 500
ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_pending": pa.bool_(),
    }
)

log = logging.getLogger(__name__)


class UnreachableRootError(OSError):
    """Raised when the root directory does not exist or its storage is unreachable."""


def list_tree(
    spark: SparkSession, root: str, max_depth: int | None = None
) -> DataFrame:
    """List entries under `root` with their `kind`, relative `path` and, for files, size and mtime.

    Each task lists its assigned directories and a bounded number of their subdirectories. The rest
    are redistributed across the cluster for the next pass. No files are opened. Executors access
    storage through PyArrow file systems.
    """
    walk = _make_tree_walker(
        _resolve_root(spark, root), max_depth or math.inf, FOLDERS_PER_TASK
    )
    dirs_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    listing_dfs = []
    while True:
        listing_dfs.append(
            materialize(dirs_df.mapInArrow(walk, from_arrow_schema(_LISTING_SCHEMA)))
        )
        pending_df = listing_dfs[-1].where("is_pending").select("path")
        n_tasks = math.ceil(pending_df.count() / FOLDERS_PER_TASK)
        if not n_tasks:
            break
        dirs_df = pending_df.repartition(n_tasks, "path")
    if listing_dfs[0].isEmpty():
        log.warning("there are no files or directories under %s", root)
    return union_all(listing_dfs).drop("is_pending")


def _resolve_root(spark: SparkSession, root: str) -> str:
    filesystem = FileSystem(spark)
    try:
        if filesystem.exists(root):
            return filesystem.arrow_uri(root)
    except (Py4JJavaError, PySparkException) as error:
        raise UnreachableRootError(f"cannot reach {root}") from error
    raise UnreachableRootError(f"{root} does not exist")


def _make_tree_walker(uri: str, max_depth: float, max_subdirs: int):
    """Build the `mapInArrow` listing function as a closure, so it is serialized with the task."""

    def iter_entries(directories):
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        queue = deque(directories)
        subdir_budget = max_subdirs
        while queue:
            parent = queue.popleft()
            # A concurrent writer may delete its temporary directory before it is listed.
            selector = fs.FileSelector(
                f"{base_path.rstrip('/')}/{parent}", allow_not_found=True
            )
            for entry in arrow_fs.get_file_info(selector):
                path = f"{parent}/{entry.base_name}".removeprefix("/")
                kind = DIRECTORY if entry.type == fs.FileType.Directory else FILE
                is_pending = kind == DIRECTORY and path.count("/") + 1 < max_depth
                if is_pending and subdir_budget:
                    queue.append(path)
                    is_pending = False
                    subdir_budget = subdir_budget - 1
                file_stats = (
                    (entry.size, entry.mtime_ns // 1000)
                    if entry.is_file
                    else (None, None)
                )
                yield kind, path, *file_stats, is_pending

    def walk(batches):
        entries = iter_entries(
            path for batch in batches for path in batch.column("path").to_pylist()
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_LISTING_SCHEMA)

    return walk
