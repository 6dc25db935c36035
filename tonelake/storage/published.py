"""Full-refresh derived tables that any tool can read as plain Parquet."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonelake.session import session_defaults
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.layout import WRITE_SETTINGS, cluster_for_write, empty_dataframe


class PublishedTable:
    """Table with only its current version at `path` and previous versions in `versions_dir`.

    A new version is fully staged, renamed to `ready`, and then swapped with the current one. If
    the swap is interrupted, the next reader or writer completes it.
    """

    def __init__(
        self, spark: SparkSession, path: str, versions_dir: str, schema: StructType
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._versions = versions_dir
        self._files = FileSystem(spark)

    def exists(self) -> bool:
        """Complete any pending swap and return whether a version has been published."""
        if self._files.exists(ready_dir := f"{self._versions}/ready"):
            if self._files.exists(self.path):
                self._files.move(self.path, f"{self._versions}/former-{uuid4().hex}")
            self._files.move(ready_dir, self.path)
        return self._files.exists(self.path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `df` and read them back."""
        self.exists()
        staging_dir = f"{self._versions}/draft-{uuid4().hex}"
        if partition_by:
            clustered_df = cluster_for_write(df, partition_by)
            with session_defaults(df.sparkSession, WRITE_SETTINGS):
                clustered_df.write.partitionBy(*partition_by).parquet(staging_dir)
        else:
            df.write.parquet(staging_dir)
        self._files.move(staging_dir, f"{self._versions}/ready")
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until the next version is published."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
