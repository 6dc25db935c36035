"""Monitor a topic's traffic per micro-batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonelake.feeds import COMPACT_LISTENS, Feed
from tonelake.functions.payload import decode
from tonelake.functions.times import MINUTE_MS, arrival_ms, period_start
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LandedTable
from tonelake.storage.scratch import cached
from tonelake.storage.versioned import VersionedTable
from tonelake.streaming.app import BatchAction, Output, StreamApp

PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """The ID, row count and preview rows of a single micro-batch."""

    batch_id: int
    n_rows: int
    preview: list[Row]


def log_report(report: BatchReport) -> None:
    """Log a batch's ID, row count and preview rows."""
    preview_text = "".join(f"\n  {row.asDict()}" for row in report.preview)
    log.info("batch %d has %d rows%s", report.batch_id, report.n_rows, preview_text)


def for_each_batch(
    app: StreamApp,
    name: str,
    feed: Feed,
    action: BatchAction,
    output: Output | None = None,
) -> StreamingQuery:
    """Call `action` with each decoded batch of a feed, including `broker_time`, and its ID."""

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        action(decode(messages_df, feed.schema, ["broker_time"]), batch_id)

    return app.on_batches(name, [feed.topic], process_batch, output)


def traffic_table(lake: Lake, feed: Feed = COMPACT_LISTENS) -> VersionedTable:
    """Return the table of total and unparseable row counts per batch and arrival minute."""
    schema = "batch_id bigint, minute_start timestamp, n_rows bigint, n_blank bigint"
    return lake.table(f"traffic/{feed.table}", schema)


def start_monitor(
    app: StreamApp,
    on_report: Callable[[BatchReport], None] = log_report,
    feed: Feed = COMPACT_LISTENS,
) -> StreamingQuery:
    """Report each batch of a feed and append its row counts to the traffic table."""
    table = traffic_table(app.lake, feed)
    all_null = reduce(and_, (F.isnull(name) for name in feed.schema.names))
    arrival_minute = period_start(arrival_ms(), MINUTE_MS).alias("minute_start")

    def report_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.count("*").alias("n_rows"),
            F.count_if(all_null).alias("n_blank"),
        ]
        with cached(batch_df.groupBy(arrival_minute).agg(*agg_exprs)) as counts_df:
            n_rows = counts_df.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
            table.append(
                counts_df.withColumn("batch_id", F.lit(batch_id)).coalesce(1), batch_id
            )
        table.merge_recent()
        on_report(
            BatchReport(
                batch_id, n_rows, batch_df.drop("broker_time").take(PREVIEW_ROWS)
            )
        )

    return for_each_batch(app, f"monitor/{feed.table}", feed, report_batch, table)


def tail_table(lake: Lake, feed: Feed = COMPACT_LISTENS) -> LandedTable:
    """Return the table of decoded messages captured by `start_tail`."""
    return LandedTable(
        lake.spark, lake.path(f"tail/{feed.table}"), feed.schema, partition_by=()
    )


def start_tail(app: StreamApp, feed: Feed = COMPACT_LISTENS) -> StreamingQuery:
    """Capture a feed's decoded messages (only new ones if the source starts at `latest`)."""
    table = tail_table(app.lake, feed)

    def build_writer(messages_df: DataFrame) -> DataStreamWriter:
        return table.sink(decode(messages_df, feed.schema), cluster=False)

    return app.subscribe(f"tail/{feed.table}", [feed.topic], build_writer, table)
