"""Record per-batch progress metrics to detect streaming queries that fall behind."""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import SourceProgress
from pyspark.sql.types import StructType

from tonelake.functions.times import MINUTE_MS, SECOND_MS
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.lake import Lake
from tonelake.storage.layout import empty_dataframe
from tonelake.streaming.app import AVAILABLE_NOW, MESSAGE_COUNT, StreamApp

_PROGRESS_DIR = "monitoring/progress"
_SCHEMA = (
    "stream string, run_id string, catching_up boolean, batch_id bigint, started_at timestamp, "
    "n_rows bigint, duration_ms bigint, source_backlog bigint"
)
_DRAIN_SECONDS = 60


def get_broker_backlog(source: SourceProgress) -> int | None:
    """Return the total Kafka offset lag after a batch, or None if unknown or not a Kafka source."""
    if not source.description.startswith("Kafka") or source.latestOffset in (
        None,
        "None",
        "null",
    ):
        return None
    end_offsets = json.loads(source.endOffset)
    latest_offsets = json.loads(source.latestOffset)
    return sum(
        max(0, offset - end_offsets.get(topic, {}).get(partition, offset))
        for topic, offsets in latest_offsets.items()
        for partition, offset in offsets.items()
    )


class _ProgressRecorder(StreamingQueryListener):
    """A listener that writes one small JSON file per batch of an application's queries."""

    def __init__(self, app: StreamApp):
        self._app = app
        self._files = FileSystem(app.lake.spark)
        self._open_runs = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        if (event.name or "").endswith(self._app.name_suffix):
            with self._changed:
                self._open_runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if (
            progress.runId not in self._open_runs
            or "addBatch" not in progress.durationMs
        ):
            return
        message_counts = [
            row[MESSAGE_COUNT] for row in progress.observedMetrics.values()
        ]
        record = {
            "stream": progress.name.removesuffix(self._app.name_suffix),
            "run_id": str(progress.runId),
            "catching_up": self._app.trigger == AVAILABLE_NOW,
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "n_rows": sum(message_counts) if message_counts else progress.numInputRows,
            "duration_ms": progress.batchDuration,
            "source_backlog": get_broker_backlog(progress.sources[0]),
        }
        name = f"day={progress.timestamp[:10]}/{progress.runId}-{progress.batchId}.json"
        self._files.create_text(
            self._app.lake.path(f"{_PROGRESS_DIR}/{name}"), json.dumps(record)
        )

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._open_runs.discard(event.runId)
            self._changed.notify_all()

    def drain(self) -> None:
        """Wait for the final listener events, which Spark delivers after the queries terminate."""
        with self._changed:
            if not self._changed.wait_for(lambda: not self._open_runs, _DRAIN_SECONDS):
                raise TimeoutError(
                    f"the progress of {len(self._open_runs)} streams is incomplete"
                )


@contextmanager
def recording_progress(app: StreamApp) -> Iterator[None]:
    """Record batch progress for the app's queries that start and terminate within this context."""
    recorder = _ProgressRecorder(app)
    app.lake.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.drain()
        finally:
            app.lake.spark.streams.removeListener(recorder)


def build_progress_report(lake: Lake, budget_ms: int = MINUTE_MS) -> DataFrame:
    """Return each recorded batch's row count, duration, throughput, backlog and `overran` flag.

    The backlog is the number of messages pending when the batch ended. Kafka sources report it
    directly. For file sources, it is the total row count of the later batches in the same
    `AVAILABLE_NOW` run, and null with any other trigger.
    """
    schema = StructType.fromDDL(_SCHEMA)
    path = lake.path(_PROGRESS_DIR)
    if FileSystem(lake.spark).exists(path):
        progress_df = lake.spark.read.schema(schema).json(path)
    else:
        progress_df = empty_dataframe(lake.spark, schema)
    run_window = Window.partitionBy("run_id").orderBy(F.desc("batch_id"))
    remaining_rows = F.sum("n_rows").over(run_window) - F.col("n_rows")
    return progress_df.select(
        "stream",
        "batch_id",
        "started_at",
        "n_rows",
        "duration_ms",
        F.try_divide(F.col("n_rows") * SECOND_MS, "duration_ms").alias(
            "rows_per_second"
        ),
        F.coalesce(
            "source_backlog", F.when(F.col("catching_up"), remaining_rows)
        ).alias("backlog"),
        (F.col("duration_ms") > budget_ms).alias("overran"),
    )
