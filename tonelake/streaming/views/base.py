"""Base class for live views."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonelake.feeds import Feed
from tonelake.session import session_settings
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.versioned import VersionedTable
from tonelake.streaming.app import StreamApp, run_streams


class LiveView(ABC):
    """A table updated incrementally from one or more feeds. Subclass constructors take a `Lake`."""

    name: ClassVar[str]
    feeds: ClassVar[tuple[Feed, ...]]
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, table: VersionedTable | KeyedTable):
        self.table = table

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the message streams, one per feed, into the stream that `apply` consumes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table, committing it as the last step."""

    def read(self) -> DataFrame:
        """Read the current snapshot of the view."""
        return self.table.read()

    def start(self, app: StreamApp, history_dir: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        Views that need historical events read them from `history_dir`, which defaults to the lake
        root. Full partition compaction runs here when needed, never during a batch.
        """
        self.load_history(app.lake.spark, history_dir or app.lake.root)
        self.table.consolidate()
        subscriptions = [[feed.topic] for feed in self.feeds]
        with session_settings(app.lake.spark, self.settings):
            return app.subscribe_apart(
                f"views/{self.name}", subscriptions, self.sink, self.table
            )

    def load_history(self, spark: SparkSession, history_dir: str) -> None:
        """Load historical events unless a previous run already did. A no-op for most views."""

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that applies each batch of new or updated rows."""
        writer = self.prepare(*streams).writeStream.outputMode("update")
        return writer.foreachBatch(self._apply_once)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.includes(batch_id):
            # Spark saves aggregation state as the output is read, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables AQE in a stateful query's session. The work after the stateful operator is
        # a batch job, which needs AQE to handle skewed keys and to size its output files.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply(batch_df, batch_id)

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, lake_root: str | None
    ) -> DataFrame:
        """Run the view over the messages recorded in `data_dir` and return its final state."""
        app = StreamApp.replaying(spark, data_dir, lake_root)
        view = cls(app.lake)
        run_streams([view.start(app, data_dir)])
        return view.read()
