"""CSV archives that preserve raw messages beyond the broker's retention period."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonelake.functions.text import decode_utf8
from tonelake.functions.times import arrival_date
from tonelake.sources.archived import (
    CSV_DIALECT,
    LOSSLESS_FOLDER,
    ArchiveSource,
    lossless_csv_columns,
)
from tonelake.storage.lake import Lake
from tonelake.storage.landed import has_sink_batches, is_unpartitioned
from tonelake.streaming.app import StreamApp

# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
_ROWS_PER_FILE = 500_000


class CsvArchive(ABC):
    """An append-only CSV archive, partitioned by arrival date, with its own checkpoint."""

    def __init__(self, lake: Lake, name: str, topics: Sequence[str] | None):
        self.lake = lake
        self.name = name
        self.path = lake.path(name)
        self.topics = topics

    @abstractmethod
    def cells(self) -> list[Column]:
        """Return the CSV columns to write for each message."""

    def has_batches(self) -> bool:
        """Return whether a stream has written to the archive."""
        return has_sink_batches(self.lake.spark, self.path)

    def start(self, app: StreamApp) -> StreamingQuery:
        """Start archiving, or resume after the last archived message."""

        def build_writer(messages_df: DataFrame) -> DataStreamWriter:
            # An existing unpartitioned archive stays unpartitioned.
            partition_by = (
                [] if is_unpartitioned(self.lake.spark, self.path) else ["arrival_date"]
            )
            dated_df = messages_df.withColumn("arrival_date", arrival_date())
            output_df = dated_df.select(*self.cells(), *partition_by)
            writer = output_df.writeStream.format("csv").partitionBy(partition_by)
            return writer.options(
                path=self.path, maxRecordsPerFile=_ROWS_PER_FILE, **CSV_DIALECT
            )

        return app.subscribe(self.name, self.topics, build_writer, self)


class TextArchive(CsvArchive):
    """An archive of one topic as readable `key,value` rows. Lossy: invalid UTF-8 is replaced."""

    def __init__(self, lake: Lake, topic: str):
        super().__init__(lake, f"archive/text/{topic}", [topic])

    def cells(self) -> list[Column]:
        """Return the key and value as text; null and empty bytes both become an empty field."""
        return [
            F.nullif(decode_utf8(f"msg_{c}"), F.lit("")).alias(c)
            for c in ("key", "value")
        ]

    def read(self) -> DataFrame:
        """Read the archived rows, treating empty fields as null."""
        reader = self.lake.spark.read.options(multiLine=True, **CSV_DIALECT)
        return (
            reader.schema("key string, value string")
            .csv(self.path)
            .select("key", "value")
        )


class LosslessArchive(CsvArchive):
    """A byte-exact archive with message positions and timestamps, replayable through `source`."""

    def __init__(self, lake: Lake, topics: Sequence[str] | None = None):
        super().__init__(lake, LOSSLESS_FOLDER, topics)
        self.source = ArchiveSource(self.path)

    def cells(self) -> list[Column]:
        return lossless_csv_columns()

    def restore(self) -> DataFrame:
        """Read all archived messages in the schema that ingestion expects."""
        return self.source.scan(self.lake.spark)
