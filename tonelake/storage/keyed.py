"""Tables with one row per key that receive streaming upserts every minute."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonelake.storage.versioned import MAX_WRITES, VersionedTable


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table whose upsert cost scales with batch size rather than table size.

    A large batch touches keys across the table, so merging it eagerly would rewrite everything.
    Rows are appended instead, and `merge` reduces them to one per key. It runs on read, on recent
    appends once there are more than `max_writes`, and across the table in `consolidate`. It must
    be associative, accept its own output, and never move a key to another partition.
    """

    table: VersionedTable
    merge: Callable[[DataFrame], DataFrame]
    max_writes: int = MAX_WRITES

    def has_batches(self) -> bool:
        """Return whether a stream has written to the table."""
        return self.table.has_batches()

    def includes(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has been applied."""
        return self.table.includes(batch_id)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, which must have one row per key."""
        self.table.append(df, batch_id)
        self.table.merge_recent(self.merge, self.max_writes)

    def consolidate(self) -> None:
        """Compact partitions that span many directories. May exceed the trigger interval."""
        self.table.consolidate(self.merge, self.max_writes)

    def read(self) -> DataFrame:
        """Return one row per key. Already merged partitions are read without a shuffle."""
        version = self.table.current()
        counts = version.partitions()
        merged_df = self.table.scan(
            [w.only(lambda name: counts[name] == 1) for w in version.writes]
        )
        unmerged_df = self.table.scan(
            [w.only(lambda name: counts[name] > 1) for w in version.writes]
        )
        return merged_df.unionByName(self.merge(unmerged_df))
