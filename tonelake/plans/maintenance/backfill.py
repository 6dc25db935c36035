"""Backfill historical events into a landed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.times import with_event_time
from tonelake.operators.joins import skew_safe_join
from tonelake.sources.tables import read_feed
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LandedTable, LayoutMismatchError
from tonelake.storage.layout import cluster_for_write


def backfill(events: DataFrame, table: LandedTable) -> None:
    """Overwrite the hourly partitions that `events` fall into, leaving other partitions unchanged.

    IDs that overflow the table's column type become null, as they do in the stream. Columns
    missing from `events` are filled with nulls.
    """
    base_version = table.version()
    partition_cols = table.partition_by
    if not partition_cols:
        raise LayoutMismatchError(
            f"{table.path} is flat, so it has no hours to replace"
        )
    source_df = with_event_time(events)
    source_cols = {name.lower() for name in source_df.columns}
    source_df = source_df.withColumns(
        {n: F.lit(None) for n in table.schema.names if n.lower() not in source_cols}
    )
    aligned_df = source_df.select(
        *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in table.schema)
    )
    files = table.read_with_files().select(*partition_cols, "file_path").distinct()
    files_to_replace = skew_safe_join(
        files, aligned_df.select(*partition_cols).distinct(), partition_cols, "semi"
    )
    table.rewrite(
        base_version, cluster_for_write(aligned_df, partition_cols), files_to_replace
    )


def backfill_listen_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill historical listens into the stream's target table, and summarise each partition."""
    table = Lake(spark, lake_root).landed(LISTENS)
    backfill(read_feed(spark, data_dir, LISTENS), table)
    by_partition = table.read().groupBy("date", "hour")
    return by_partition.agg(
        F.count("*").alias("n_rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
