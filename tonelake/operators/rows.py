"""Operators to union, deduplicate, rank and number rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName, fingerprint
from tonelake.storage.scratch import stage


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_with_counts(events: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Deduplicate on all columns and return `cols` with each row's occurrence count as `copies`.

    The rest of each row is shuffled as a 128-bit hash rather than as a few hundred bytes of text.
    Duplicates are partially aggregated before the shuffle, so heavy duplication causes no skew.
    """
    hashes = [
        fingerprint(*events.columns, seed=seed).alias(f"_hash{seed}") for seed in (0, 1)
    ]
    projected = events.select(*cols, *hashes)
    return (
        projected.groupBy(projected.columns)
        .agg(F.count("*").alias("copies"))
        .drop("_hash0", "_hash1")
    )


def distinct_events(events: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Deduplicate events on all columns and return only `cols`."""
    return deduplicate_with_counts(events, *cols).drop("copies")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in the column `rank`.

    Spark applies the limit within each partition before the shuffle, so large groups cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 in the given order, without a single-partition sort.

    Each range partition numbers its own rows, offset by the row counts of the preceding partitions.
    Only one summary row per partition is collected to the driver. The result is backed by a staged
    table.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    with_ids = stage(partitioned.withColumns(id_cols))
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.count("*"), F.max("_serial")).collect()
    )

    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    cumulative_rows = 0
    for partition_id, row_count, max_serial in partition_stats:
        cumulative_rows += row_count
        offsets[partition_id] = cumulative_rows - max_serial
    row_number = F.col("_serial") + F.get(F.lit(offsets), "_range")
    return with_ids.select(*rows.columns, row_number.alias(output_col))
