"""Broker capacity and partition skew audits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.functions.text import decode_utf8
from tonelake.operators.sequences import Running, Sequences
from tonelake.sources.tables import read_messages

RETENTION_SECONDS = 600


def _message_bytes() -> Column:
    return F.zeroifnull(F.length("msg_key")) + F.zeroifnull(F.length("msg_value"))


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for each topic and the most frequent key in each partition.

    `load_factor` is a partition's message count divided by the topic mean; the busiest partition
    limits consumer throughput. Messages without a key are counted but excluded from `top_key`.
    """
    key = F.nullif(decode_utf8("msg_key"), F.lit("")).alias("key")
    by_key = read_messages(spark, data_dir).groupBy("topic", "msg_partition", key)
    key_stats = by_key.agg(
        F.count("*").alias("messages"), F.sum(_message_bytes()).alias("bytes")
    )
    top_key = F.min(
        F.when(F.isnotnull("key"), F.struct(-F.col("messages"), "key", "messages"))
    )
    partition_stats = key_stats.groupBy("topic", "msg_partition").agg(
        F.sum("messages").alias("n_messages"),
        F.sum("bytes").alias("n_bytes"),
        top_key["key"].alias("top_key"),
        (top_key["messages"] / F.sum("messages")).alias("top_key_share"),
    )
    topic_mean = F.avg("n_messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_factor", F.col("n_messages") / topic_mean)


def topic_retention_peaks(
    spark: SparkSession, data_dir: str, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Compute each topic's peak retained messages and bytes for the given retention period.

    The peak determines broker disk size and is the largest backlog a restarted stream can face.
    `peak_time` is the first second at the end of which the topic retained `peak_bytes`.
    """
    second = F.unix_seconds("broker_time").alias("second")
    by_second = read_messages(spark, data_dir).groupBy("topic", second)
    arrivals = by_second.agg(
        F.count("*").alias("messages"), F.sum(_message_bytes()).alias("bytes")
    )

    sign = F.col("sign")
    deltas = arrivals.withColumn("sign", F.explode(F.lit([1, -1]))).withColumn(
        "second", F.col("second") + F.when(sign < 0, retention_seconds).otherwise(0)
    )
    running_totals = {
        f"held_{name}": Running.sum(sign * F.col(name))
        for name in ("messages", "bytes")
    }
    retained = Sequences.in_slices(
        deltas, ["topic"], "second", width=3600
    ).with_running(running_totals)
    first_peak = F.min(F.struct(-F.col("held_bytes"), "second"))["second"]
    return retained.groupBy("topic").agg(
        F.max("held_messages").alias("peak_messages"),
        F.max("held_bytes").alias("peak_bytes"),
        F.timestamp_seconds(first_peak).alias("peak_time"),
    )
