"""Directory layout and table access for a data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonelake.feeds import Feed
from tonelake.storage.landed import (
    HOURLY_PARTITION_COLUMNS,
    LandedTable,
    is_unpartitioned,
    recorded_schema,
)
from tonelake.storage.published import PublishedTable
from tonelake.storage.scratch import scratch_path
from tonelake.storage.versioned import VersionedTable

VERSIONS_FOLDER = "_versions"


class Lake:
    """Landed feeds in `bronze/events`, derived tables in `tables`, positions in `checkpoints`.

    Without a root, the lake is a new one in the session's shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_path(spark, "lake")

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root.removesuffix('/')}/{relative_path}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return self.path(f"checkpoints/{stream_name}")

    def landing_path(self, table_name: str) -> str:
        """Return the directory of a landed table."""
        return self.path(f"bronze/events/{table_name}")

    def landed(self, feed: Feed) -> LandedTable:
        """Return a feed's landed table, using its existing partitioning and schema if present."""
        path = self.landing_path(feed.table)
        partition_by = (
            () if is_unpartitioned(self.spark, path) else HOURLY_PARTITION_COLUMNS
        )
        schema = recorded_schema(self.spark, path) or feed.landed_schema
        return LandedTable(self.spark, path, schema, partition_by)

    def table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a derived table that is updated incrementally."""
        return VersionedTable(
            self.spark, self.path(f"tables/{name}"), schema, partition_by
        )

    def published(self, name: str, schema: StructType) -> PublishedTable:
        """Return a derived table that is updated by full refresh."""
        paths = self.path(f"tables/{name}"), self.path(f"{VERSIONS_FOLDER}/{name}")
        return PublishedTable(self.spark, *paths, schema)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the new version of a `published` table and read it back."""
        return self.published(name, df.schema).replace(df, partition_by)
