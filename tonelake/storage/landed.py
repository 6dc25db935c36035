"""Bronze tables for events landed by streaming ingestion."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StructType

from tonelake.functions.times import epoch_ms, time_columns
from tonelake.session import session_defaults
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.layout import (
    WRITE_SETTINGS,
    cluster_for_write,
    conform_to_schema,
    empty_dataframe,
)
from tonelake.storage.scratch import materialize
from tonelake.storage.sink_log import SinkLog, Switch, data_files

HOURLY_PARTITION_COLUMNS = ("date", "hour")

# Type widenings that Spark supports when reading existing Parquet columns.
_TYPE_WIDENINGS = {IntegerType(): LongType(), FloatType(): DoubleType()}


def has_sink_batches(spark: SparkSession, path: str) -> bool:
    """Return whether the file sink at `path` has any commits."""
    return SinkLog(spark, path).exists()


def recorded_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the latest schema recorded for a landed table, if any."""
    fs = FileSystem(spark)
    schema_path = fs.last(f"{path}/_schemas")
    return (
        StructType.fromJson(json.loads(fs.read_text(schema_path)))
        if schema_path
        else None
    )


def is_unpartitioned(spark: SparkSession, path: str) -> bool:
    """Return whether the table has data files directly in its root directory."""
    return FileSystem(spark).count(path, "part-*") > 0


class LayoutMismatchError(ValueError):
    """Raised when a table's stored partitioning or schema is incompatible with the expected one."""


class LandedTable:
    """Parquet table written by Spark's exactly-once file sink, by default under `date=D/hour=H`.

    Backfills and compactions add files to the same directories and then commit by switching the
    sink log, so a plain `spark.read.parquet` always sees a consistent table. The stream can keep
    running during these operations.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.log = SinkLog(spark, path)

    def has_batches(self) -> bool:
        """Return whether the table has any commits."""
        return self.log.exists()

    def sink(self, events_df: DataFrame, cluster: bool = True) -> DataStreamWriter:
        """Return a writer that appends each event, however late, to its event-time partition.

        With `cluster=False` there is no shuffle, and each input task writes its own files. The
        schema may add columns or widen types; existing data is not rewritten.
        """
        self._declare_layout()
        df = events_df.select(*self.schema.names)
        if cluster:
            df = cluster_for_write(df, self.partition_by)
        writer = df.writeStream.format("parquet").outputMode("append")
        return writer.partitionBy(*self.partition_by).option("path", self.path)

    def follow(self) -> DataFrame:
        """Stream the table. Restart from scratch after a `rewrite`, which redelivers rows."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """Read committed rows with the declared schema; `date` remains a string."""
        return self._scan(StructType())

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with `start <= ts < end`, pruning hourly partitions outside the range."""

        def to_partition_key(ms: int) -> Column:
            columns = time_columns(F.lit(ms))
            return F.struct(
                *(columns[name].alias(name) for name in HOURLY_PARTITION_COLUMNS)
            )

        first_ms = epoch_ms(start)
        last_ms = epoch_ms(end) - 1
        partition_filter = F.struct(*HOURLY_PARTITION_COLUMNS).between(
            to_partition_key(first_ms), to_partition_key(last_ms)
        )
        return self.read().filter(
            partition_filter & F.col("ts").between(first_ms, last_ms)
        )

    def read_with_files(self) -> DataFrame:
        """Read committed rows with `file_path`, `file_size` and `row_index` metadata columns."""
        metadata_schema = StructType.fromDDL(
            "file_path string, file_size bigint, row_index bigint"
        )
        return self._scan(metadata_schema)

    def version(self) -> Switch:
        """Return the maintenance version. Call this before reading the rows for the next change."""
        return self.log.latest()

    def rewrite(
        self,
        base_version: Switch,
        df: DataFrame,
        old_files_df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically replace the files in `old_files_df.file_path` with the rows of `df`.

        Files appended by the stream since the caller read the table are preserved. `validate`
        receives the staged rows and can raise to abort, leaving the table unchanged. The rewrite
        fails if `base_version` is stale.
        """
        self._declare_layout()
        fs = FileSystem(self.spark)
        change_id = uuid4().hex
        staging_dir = f"{self.log.workspace(change_id)}/rows"
        with session_defaults(df.sparkSession, WRITE_SETTINGS):
            conform_to_schema(df, self.schema).write.partitionBy(
                *self.partition_by
            ).parquet(staging_dir)
        if validate:
            validate(self.spark.read.schema(self.schema).parquet(staging_dir))

        final_path = F.replace("file_path", F.lit(staging_dir.removeprefix(self.path)))
        new_files_df = materialize(
            data_files(self.spark, staging_dir).withColumn("file_path", final_path)
        )
        self.log.create()
        for name in fs.names(staging_dir, "*/" * len(self.partition_by) + "part-*"):
            fs.move(f"{staging_dir}/{name}", f"{self.path}/{name}")
        self.log.switch(
            base_version,
            change_id,
            lambda files_df: _exclude_files(files_df, old_files_df).unionByName(
                new_files_df
            ),
            adds_files=True,
        )

    def drop(
        self, base_version: Switch, old_files_df: DataFrame, change_id: str
    ) -> None:
        """Atomically remove the files in `old_files_df.file_path` from the table."""
        self.log.switch(
            base_version,
            change_id,
            lambda files_df: _exclude_files(files_df, old_files_df),
            adds_files=False,
        )

    def _declare_layout(self) -> None:
        """Validate the partitioning and schema against existing data, then record the schema."""
        fs = FileSystem(self.spark)
        if self.partition_by and is_unpartitioned(self.spark, self.path):
            raise LayoutMismatchError(f"{self.path} is stored flat, not partitioned")
        if not self.partition_by and fs.count(self.path, "*=*"):
            raise LayoutMismatchError(f"{self.path} is stored partitioned, not flat")
        stored_schema = recorded_schema(self.spark, self.path)
        if stored_schema == self.schema:
            return
        new_types = {field.name: field.dataType for field in self.schema}
        incompatible = [
            field.simpleString()
            for field in stored_schema or self._unrecorded_schema()
            if new_types.get(field.name, "")
            not in (field.dataType, _TYPE_WIDENINGS.get(field.dataType))
        ]
        if incompatible:
            raise LayoutMismatchError(
                f"{self.path} would lose or narrow its columns {incompatible}"
            )
        schema_version = fs.count(f"{self.path}/_schemas") + 1
        fs.create_text(
            f"{self.path}/_schemas/{schema_version:06d}.json", self.schema.json()
        )

    def _unrecorded_schema(self) -> StructType:
        """Infer the schema of an externally created table, excluding partition columns."""
        if not self.has_batches() or self.read().isEmpty():
            return StructType()
        return self.spark.read.parquet(self.path).drop(*self.partition_by).schema

    def _scan(self, metadata_schema: StructType) -> DataFrame:
        if not self.has_batches():
            return empty_dataframe(
                self.spark, StructType([*self.schema, *metadata_schema])
            )
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(
            *self.schema.names, *(f"_metadata.{name}" for name in metadata_schema.names)
        )


def _exclude_files(files_df: DataFrame, old_files_df: DataFrame) -> DataFrame:
    return files_df.join(
        old_files_df.select("file_path").distinct(), "file_path", "anti"
    )
