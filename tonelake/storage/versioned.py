"""Versioned Parquet tables with atomic commits and immutable data files.

Overwriting Parquet in place loses rows when a job fails midway, and appending duplicates them when
a batch is replayed. Here every change is a regular Spark write to a new directory,
`write=ID/<partition directories>`, followed by a small commit file in `_commits` that lists the
active directories. Until that file exists, readers see the previous version. A table supports only
one writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonelake.session import session_defaults
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.layout import (
    WRITE_SETTINGS,
    cluster_for_write,
    conform_to_schema,
    empty_dataframe,
    partition_name,
)

# Maximum number of appends to leave uncompacted.
MAX_WRITES = 30

# Partition name used for the single partition of an unpartitioned table.
_UNPARTITIONED = ""

MergeFunction = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Write:
    """A data directory and its active partitions, such as `date=2025-10-01/hour=3`.

    `recent` marks an append that has not been compacted yet.
    """

    folder: str
    partitions: list[str]
    intact: bool = True
    recent: bool = False

    def only(self, predicate: Callable[[str], bool]) -> "Write":
        """Return a copy with only the partitions that match `predicate`."""
        active = [partition for partition in self.partitions if predicate(partition)]
        return replace(
            self, partitions=active, intact=self.intact and active == self.partitions
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot, with the ID of the last micro-batch it includes."""

    number: int = 0
    writes: list[Write] = field(default_factory=list)
    batch_id: int | None = None
    notes: dict = field(default_factory=dict)

    def partitions(self) -> Counter[str]:
        """Count the writes that contain rows for each partition."""
        return Counter(
            partition for write in self.writes for partition in write.partitions
        )

    def includes(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed, e.g. one replayed after a restart."""
        return (
            batch_id is not None
            and self.batch_id is not None
            and batch_id <= self.batch_id
        )


def latest_version(fs: FileSystem, table_path: str) -> Version:
    """Return the latest committed version of a table, or an empty version if it has no commits.

    Commits are bucketed by their leading digits, so the lookup lists only two small directories.
    """
    buckets = reversed(fs.names(f"{table_path}/_commits", "[0-9]*"))
    latest_per_bucket = (
        fs.last(f"{table_path}/_commits/{bucket}") for bucket in buckets
    )
    commit_path = next(filter(None, latest_per_bucket), None)
    if commit_path is None:
        return Version()
    record = json.loads(fs.read_text(commit_path))
    return Version(
        **{**record, "writes": [Write(**write) for write in record["writes"]]}
    )


class VersionedTable:
    """A table with a declared schema, optionally partitioned by date or integer columns.

    Changes that pass a `batch_id` are idempotent: a batch that was already applied is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._files = FileSystem(spark)
        self._committed: Version | None = None

    def current(self) -> Version:
        """Return the version currently visible to readers.

        A stream adds a commit every minute, so to avoid listing the commit log again, a writer
        reuses its own last commit as long as it still exists and has no successor.
        """
        cached = self._committed
        if (
            cached
            and self._has_commit(cached.number)
            and not self._has_commit(cached.number + 1)
        ):
            return cached
        return latest_version(self._files, self.path)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.current().number > 0

    def has_batches(self) -> bool:
        """Return whether a stream has written to the table."""
        return self.current().batch_id is not None

    def includes(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been applied."""
        return self.current().includes(batch_id)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame."""
        writes = self.current().writes
        if partitions is not None:
            writes = [write.only(lambda name: name in partitions) for write in writes]
        return self.scan(writes)

    def scan(self, writes: Sequence[Write]) -> DataFrame:
        """Read the given writes, whether or not they are committed."""
        paths = [
            f"{self.path}/{write.folder}/{partition}"
            for write in writes
            if write.partitions
            for partition in ([_UNPARTITIONED] if write.intact else write.partitions)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` belong to."""
        keys_df = rows.select(*self.partition_by).distinct()
        return {
            row[0]
            for row in keys_df.select(partition_name(self.partition_by)).collect()
        }

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` to the table."""
        base = self.current()
        if not base.includes(batch_id):
            write = replace(self.write(base, self._clustered(rows)), recent=True)
            self.commit(base, write, (), batch_id)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        base = self.current()
        if not base.includes(batch_id):
            self.commit(
                base,
                self.write(base, self._clustered(rows)),
                base.partitions(),
                batch_id,
            )

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Atomically drop the given partitions and add `rows`, keeping all other partitions."""
        base = self.current()
        if not base.includes(batch_id):
            self.commit(
                base, self.write(base, self._clustered(rows)), partitions, batch_id
            )

    def merge_recent(
        self, merge: MergeFunction = _identity, max_writes: int = MAX_WRITES
    ) -> None:
        """Compact recent appends into one write, applying `merge`, once they exceed `max_writes`.

        This rewrites each row at most once, so its cost does not grow with the table size.
        """
        base = self.current()
        recent_writes = [write for write in base.writes if write.recent]
        if len(recent_writes) > max_writes:
            merged = self.write(base, self._clustered(merge(self.scan(recent_writes))))
            self.commit(
                replace(base, writes=[w for w in base.writes if not w.recent]),
                merged,
                (),
            )

    def consolidate(
        self, merge: MergeFunction = _identity, max_writes: int = MAX_WRITES
    ) -> None:
        """Fully compact partitions that span more than `max_writes` writes, applying `merge`."""
        write_counts = self.current().partitions()
        if fragmented := {
            name for name, count in write_counts.items() if count > max_writes
        }:
            self.replace_partitions(merge(self.read(fragmented)), fragmented)

    def start_over(self, **notes) -> None:
        """Truncate the table and reset its batch ID so that a stream can start from batch 0."""
        base = replace(self.current(), writes=[], batch_id=None)
        self.commit(base, Write("", []), (), **notes)

    def write(self, base: Version, rows: DataFrame) -> Write:
        """Stage `rows` in a new directory for the version after `base`, without repartitioning."""
        folder = f"write=v{base.number + 1}-{uuid4().hex[:12]}"
        path = f"{self.path}/{folder}"
        writer = conform_to_schema(rows, self.schema).write
        if not self.partition_by:
            writer.parquet(path)
            return Write(folder, [_UNPARTITIONED])
        with session_defaults(rows.sparkSession, WRITE_SETTINGS):
            writer.partitionBy(*self.partition_by).parquet(path)
        partition_glob = "/".join(f"{name}=*" for name in self.partition_by)
        return Write(folder, self._files.names(path, partition_glob))

    def commit(
        self,
        base: Version,
        write: Write,
        dropped_partitions: Collection[str],
        batch_id: int | None = None,
        **notes,
    ) -> None:
        """Commit the version after `base`, failing if another writer has already committed it."""
        dropped_partitions = set(dropped_partitions)
        retained_writes = [
            w.only(lambda name: name not in dropped_partitions) for w in base.writes
        ]
        version = Version(
            number=base.number + 1,
            writes=[w for w in (*retained_writes, write) if w.partitions],
            batch_id=base.batch_id if batch_id is None else batch_id,
            notes=base.notes | notes,
        )
        self._files.create_text(
            self._commit_path(version.number), json.dumps(asdict(version))
        )
        self._committed = version
        log.info(
            "%s: version %d, %d new folders",
            self.path,
            version.number,
            len(write.partitions),
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number - number % 1000:012d}/{number:012d}.json"

    def _has_commit(self, number: int) -> bool:
        return self._files.exists(self._commit_path(number))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return cluster_for_write(rows, self.partition_by) if self.partition_by else rows
