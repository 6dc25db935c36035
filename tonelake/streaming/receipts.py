"""Track consumed offset ranges and detect messages lost to retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonelake.sources.messages import FileSource
from tonelake.storage.lake import Lake
from tonelake.storage.versioned import VersionedTable
from tonelake.streaming.app import StreamApp

_PARTITION_KEYS = ["topic", "msg_partition"]


class MessagesLostError(RuntimeError):
    """Raised when retention has deleted messages before a subscription consumed them."""


def receipts_table(lake: Lake) -> VersionedTable:
    """Return the table of offset ranges consumed per batch and topic partition."""
    schema = (
        "batch_id bigint, topic string, msg_partition int, first_offset bigint, "
        "last_offset bigint, n_messages bigint, n_bytes bigint"
    )
    return lake.table("receipts", schema)


def start_receipts(app: StreamApp) -> StreamingQuery:
    """Subscribe to all topics and record consumed offsets; raise if unread messages have expired.

    The Kafka connector detects this data loss itself, so only file sources are checked here.
    """
    table = receipts_table(app.lake)
    if isinstance(app.source, FileSource) and table.exists():
        _check_retention_gap(table.read(), app.source.scan(app.lake.spark))

    def record_offsets(batch_df: DataFrame, batch_id: int) -> None:
        receipts_df = batch_df.groupBy(*_PARTITION_KEYS).agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("n_messages"),
            F.zeroifnull(F.sum(F.length("msg_value"))).alias("n_bytes"),
        )
        table.append(receipts_df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        table.merge_recent()

    return app.on_batches("receipts", None, record_offsets, table)


def _check_retention_gap(receipts_df: DataFrame, messages_df: DataFrame) -> None:
    """Raise if a partition's oldest retained offset is past the next offset to consume."""
    next_offsets_df = receipts_df.groupBy(*_PARTITION_KEYS).agg(
        (F.max("last_offset") + 1).alias("next_offset")
    )
    oldest_offsets_df = messages_df.groupBy(*_PARTITION_KEYS).agg(
        F.min("msg_offset").alias("oldest_offset")
    )
    if (
        gap := next_offsets_df.join(oldest_offsets_df, _PARTITION_KEYS)
        .filter("oldest_offset > next_offset")
        .first()
    ):
        raise MessagesLostError(f"unread messages are gone: {gap.asDict()}")
