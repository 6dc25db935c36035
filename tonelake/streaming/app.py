"""Start streaming queries with checkpoint validation and await their termination."""

import logging
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonelake.session import scheduler_pool, session_defaults
from tonelake.sources.messages import MessageSource
from tonelake.sources.tables import recorded_source
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LandedTable
from tonelake.storage.layout import WRITE_SETTINGS

EVERY_MINUTE = "1 minute"
AVAILABLE_NOW = "available-now"
MESSAGE_COUNT = "message_count"
EVERYTHING = "everything"
_POLL_SECONDS = 0.2
# Checkpoint log entries for a batch in which the only source had no offset yet.
_EMPTY_BATCH = {"offsets": "v1\n{}\n-", "commits": "v1\n{}"}

BatchAction = Callable[[DataFrame, int], None]
Sink = Callable[..., DataStreamWriter]

log = logging.getLogger(__name__)


class Output(Protocol):
    """The destination of a streaming query."""

    def has_batches(self) -> bool:
        """Return whether a stream has written to this output."""


class MissingCheckpointError(RuntimeError):
    """Raised when a stream's output has batches but its checkpoint has none."""


class MissingOutputError(RuntimeError):
    """Raised when a stream's checkpoint has committed batches but its output has none."""


class ModeMismatchError(RuntimeError):
    """Raised when a stream is restarted with a different ingestion mode."""


@dataclass(frozen=True)
class StreamApp:
    """The source, lake and trigger shared by an application's streaming queries.

    The trigger is a processing-time interval, or `AVAILABLE_NOW` to process all available data
    and then stop.
    """

    source: MessageSource
    lake: Lake
    trigger: str = EVERY_MINUTE

    @classmethod
    def replaying(
        cls, spark: SparkSession, data_dir: str, lake_root: str | None = None
    ) -> "StreamApp":
        """Create an app whose streams replay the messages recorded in `data_dir` and then stop."""
        return cls(
            recorded_source(spark, data_dir), Lake(spark, lake_root), AVAILABLE_NOW
        )

    def subscribe(
        self,
        name: str,
        topics: Sequence[str] | None,
        sink: Sink,
        output: Output | None = None,
    ) -> StreamingQuery:
        """Start the query `name`, reading `topics` (all if None) into the writer `sink` builds."""
        return self.subscribe_apart(name, [topics], sink, output)

    def subscribe_apart(
        self,
        name: str,
        subscriptions: Sequence[Sequence[str] | None],
        sink: Sink,
        output: Output | None = None,
    ) -> StreamingQuery:
        """Like `subscribe`, but pass `sink` a separate streaming DataFrame per subscription."""
        if not self._has_logged(name, "commits"):
            self._skip_backlog(name, len(subscriptions), sink, output)
        # A file source's row count covers every topic in its files, so count subscribed rows here.
        count_metric = F.count("*").alias(MESSAGE_COUNT)
        streams = [
            self.source.read(self.lake.spark, topics).observe(
                f"subscription_{index}", count_metric
            )
            for index, topics in enumerate(subscriptions)
        ]
        return self.start(name, sink(*streams), output)

    def keep_mode(self, name: str, mode: str) -> None:
        """Persist a stream's ingestion mode on first start, and raise if it later changes."""
        fs = FileSystem(self.lake.spark)
        marker_path = f"{self.lake.checkpoint(name)}/mode"
        if not fs.exists(marker_path):
            fs.create_text(
                marker_path, EVERYTHING if self._has_logged(name, "offsets") else mode
            )
        if (saved_mode := fs.read_text(marker_path)) != mode:
            raise ModeMismatchError(
                f"{name} has landed {saved_mode} so far, and cannot go on with {mode}"
            )

    def on_batches(
        self,
        name: str,
        topics: Sequence[str] | None,
        action: BatchAction,
        output: Output | None,
    ) -> StreamingQuery:
        """Start a query that calls `action` with each micro-batch of messages and its batch ID.

        After a crash, the last batch is replayed with the same ID.
        """
        return self.subscribe(
            name, topics, lambda df: df.writeStream.foreachBatch(action), output
        )

    def start(
        self, name: str, writer: DataStreamWriter, output: Output | None = None
    ) -> StreamingQuery:
        """Start the query `name`, resuming from its checkpoint if one exists."""
        checkpoint = self.lake.checkpoint(name)
        if isinstance(output, LandedTable) and output.log.awaits_stream():
            self._begin_after_batch_zero(name)
        if output is not None:
            self._check_pair(name, output)
        log.info("starting %s with the checkpoint %s", name, checkpoint)
        if self.trigger == AVAILABLE_NOW:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger)
        writer = writer.queryName(name + self.name_suffix).option(
            "checkpointLocation", checkpoint
        )
        # Use a scheduler pool per query so that a feed with a backlog cannot starve the others.
        spark = self.lake.spark
        with session_defaults(spark, WRITE_SETTINGS), scheduler_pool(spark, name):
            return writer.start()

    @property
    def name_suffix(self) -> str:
        """Query name suffix that distinguishes this lake from others in the same session."""
        return f"@{zlib.crc32(self.lake.root.encode()):08x}"

    def _skip_backlog(
        self, name: str, n_streams: int, sink: Sink, output: Output | None
    ) -> None:
        """Advance a new stream to the end of its source, only once.

        A marker file records the skip, because an empty source leaves no batch in the checkpoint.
        """
        fs = FileSystem(self.lake.spark)
        marker = f"{self.lake.checkpoint(name)}/backlog_skipped"
        backlogs = [self.source.skip_backlog(self.lake.spark) for _ in range(n_streams)]
        if backlogs[0] is not None and not fs.exists(marker):
            run_streams(
                [
                    replace(self, trigger=AVAILABLE_NOW).start(
                        name, sink(*backlogs), output
                    )
                ]
            )
            fs.create_text(marker, "")

    def _begin_after_batch_zero(self, name: str) -> None:
        """Seed a new checkpoint with an empty batch 0, since the sink would discard that batch."""
        for log_name, entry in _EMPTY_BATCH.items():
            if not self._has_logged(name, log_name):
                path = f"{self.lake.checkpoint(name)}/{log_name}/0"
                FileSystem(self.lake.spark).create_text(path, entry)

    def _check_pair(self, name: str, output: Output) -> None:
        """Raise if a checkpoint exists without its output, or vice versa.

        Either case causes silent data loss. A new checkpoint restarts batch IDs at 0, which an
        existing output discards as replays. An existing checkpoint never resends committed batches
        to a new output.
        """
        checkpoint = self.lake.checkpoint(name)
        has_batches = output.has_batches()
        if has_batches and not self._has_logged(name, "offsets"):
            raise MissingCheckpointError(
                f"the output of {name} has batches, but {checkpoint} is empty"
            )
        if not has_batches and self._has_logged(name, "commits"):
            raise MissingOutputError(
                f"{checkpoint} has batches, but the output of {name} has none"
            )

    def _has_logged(self, name: str, log_name: str) -> bool:
        return (
            FileSystem(self.lake.spark).count(
                f"{self.lake.checkpoint(name)}/{log_name}"
            )
            > 0
        )


def run_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Given a generator, this also stops the queries already started when a later one fails to start.
    """
    started = []
    try:
        for query in queries:
            started.append(query)
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started:
            query.stop()
