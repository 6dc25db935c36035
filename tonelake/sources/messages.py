"""Kafka and Parquet sources that stream raw messages with a common schema."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tonelake.storage.filesystem import FileSystem

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, broker_time timestamp, "
    "timestamp_type int, msg_key binary, msg_value binary"
)
POSITION_COLUMNS = ["topic", "msg_partition", "msg_offset"]

StartingOffsets = Literal["earliest", "latest"]

# Maps Spark's Kafka source columns to their names in `MESSAGE_SCHEMA`.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
    "key": "msg_key",
    "value": "msg_value",
}


class MissingConnectorError(RuntimeError):
    """Raised when the session was started without the Kafka connector package."""


class MessageSource(Protocol):
    """Interface for sources that stream messages conforming to `MESSAGE_SCHEMA`."""

    def read(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        """Stream the given topics, or all topics if none are given."""

    def skip_backlog(self, spark: SparkSession) -> DataFrame | None:
        """Return a stream to run once before the first start to skip the backlog, if needed."""


@dataclass(frozen=True)
class KafkaSource:
    """Kafka message source. Requires the `spark-sql-kafka-0-10` package on the classpath.

    `starting` applies only to streams without a checkpoint. `min_partitions` increases decoding
    parallelism for topics with few partitions. With `fail_on_data_loss`, the stream fails instead
    of skipping messages that retention deleted before they were read.
    """

    servers: str
    starting: StartingOffsets = "earliest"
    max_messages_per_batch: int | None = None
    min_partitions: int | None = None
    fail_on_data_loss: bool = True
    client_settings: dict[str, str] = field(default_factory=dict)

    def options(self, topics: Sequence[str] | None) -> dict[str, str]:
        """Build the Kafka reader options for a subscription."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            **(
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": ".*"}
            ),
            "startingOffsets": self.starting,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "minPartitions": self.min_partitions,
            **{f"kafka.{key}": value for key, value in self.client_settings.items()},
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def read(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        """Stream the given topics, or all topics if none are given."""
        try:
            kafka_df = (
                spark.readStream.format("kafka").options(**self.options(topics)).load()
            )
        except AnalysisException as error:
            if "Failed to find data source" not in str(error):
                raise
            package = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
            raise MissingConnectorError(
                f"to read from Kafka, use spark-submit --packages {package}"
            ) from error
        return from_kafka(kafka_df)

    def skip_backlog(self, spark: SparkSession) -> None:
        """No-op: the connector resolves the latest offsets itself."""


@dataclass(frozen=True)
class FileSource:
    """Message source backed by a Parquet file or a directory that receives new files.

    Each micro-batch is limited by `max_files_per_batch` if set, otherwise by `max_bytes_per_batch`,
    so a large backlog is committed incrementally.
    """

    path: str
    starting: StartingOffsets = "earliest"
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int = 256 * 1024**3

    def read(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        """Stream the given topics, or all topics if none are given."""
        if self.max_files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.max_files_per_batch}
        else:
            rate_limit = {"maxBytesPerTrigger": self.max_bytes_per_batch}
        reader = file_stream(spark).options(**rate_limit)
        return _filter_topics(
            self._load(reader, streamable_path(spark, self.path)), topics
        )

    def scan(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Batch-read existing messages for the given topics, or all topics if none are given."""
        return _filter_topics(self._load(spark.read, self.path), topics)

    def skip_backlog(self, spark: SparkSession) -> DataFrame | None:
        """For `latest`, return an empty stream that marks existing files as seen but reads none."""
        if self.starting == "earliest":
            return None
        unlimited_source = replace(
            self, max_files_per_batch=None, max_bytes_per_batch=2**63 - 1
        )
        return unlimited_source.read(spark, None).filter(F.lit(False))

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.schema(MESSAGE_SCHEMA).parquet(path)


def _filter_topics(messages_df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return messages_df.filter(F.col("topic").isin(*topics)) if topics else messages_df


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Select and rename Spark's Kafka source columns to match `MESSAGE_SCHEMA`."""
    return kafka_df.select(*_KAFKA_COLUMNS).toDF(*_KAFKA_COLUMNS.values())


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a reader for files of any age; the default skips any a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as `readStream` requires; leave other paths as is."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if FileSystem(spark).is_file(path) else path
