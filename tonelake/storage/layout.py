"""File layout, partitioning and schema helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tonelake.session import task_count

TARGET_FILE_BYTES = 128 * 1024 * 1024
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writes to many partitions are dominated by file-open overhead rather than data volume, so keep
# them parallel even when they are small.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns to reduce the number of output files.

    Streaming batches are heavily skewed toward a single hour. Unlike repartitioning, rebalancing
    splits a skewed partition across tasks based on its runtime size. This requires AQE; when it
    is disabled, salting spreads each partition across up to half of the tasks.
    """
    if (
        partition_by
        and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
    ):
        n_salts = F.lit(max(1, task_count(df.sparkSession) // 2))
        return df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), n_salts))
    return df.hint("rebalance", *partition_by)


def partition_name(partition_by: Sequence[str]) -> Column:
    """Build a row's partition path, e.g. `date=2025-10-01/hour=3`, from date or integer columns."""
    values = [
        F.ifnull(F.col(name).cast("string"), F.lit(NULL_PARTITION))
        for name in partition_by
    ]
    return F.format_string("/".join(f"{name}=%s" for name in partition_by), *values)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`."""
    return df.selectExpr(
        *(_cast_to_field_sql(f"`{field.name}`", field) for field in schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(*(_cast_to_field_sql("NULL", field) for field in schema))
        .limit(0)
    )


def _cast_to_field_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
