"""Intermediate results, kept in shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tonelake.storage.filesystem import FileSystem


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tonelake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, optionally in another session.

    This is slightly slower than `materialize`, but gives Spark accurate size statistics, so it can
    choose a broadcast join before shuffling the other side. The table is deleted when the
    application exits.
    """
    path = scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    FileSystem(rows.sparkSession).remove_on_exit(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
