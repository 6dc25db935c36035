"""Command-line interface for running streams, lake maintenance and jobs."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.catalog import all_jobs, all_views, job_options, parse_options
from tonelake.feeds import FEEDS
from tonelake.plans.audits.completeness import compare_with_messages
from tonelake.plans.maintenance.backfill import backfill
from tonelake.plans.maintenance.compaction import compact
from tonelake.plans.maintenance.expiry import FeedRetention
from tonelake.plans.maintenance.leftovers import find_orphan_files
from tonelake.session import build_session
from tonelake.sources.archived import ArchiveSource
from tonelake.sources.listing import UnreachableRootError, list_tree
from tonelake.sources.messages import (
    FileSource,
    KafkaSource,
    MessageSource,
    MissingConnectorError,
)
from tonelake.sources.tables import read_feed
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LandedTable, LayoutMismatchError
from tonelake.streaming.app import (
    AVAILABLE_NOW,
    EVERY_MINUTE,
    ModeMismatchError,
    MissingCheckpointError,
    MissingOutputError,
    StreamApp,
    run_streams,
)
from tonelake.streaming.archive import LosslessArchive, TextArchive
from tonelake.streaming.ingest import land_feeds, start_unified_landing
from tonelake.streaming.monitor import start_monitor
from tonelake.streaming.progress import build_progress_report, recording_progress
from tonelake.streaming.quarantine import land_validated

ROOT_ENV_VAR = "TONELAKE_ROOT"
_FEEDS = {feed.topic: feed for feed in FEEDS}

log = logging.getLogger("tonelake")


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid or incompatible."""


# User-correctable errors, logged without a stack trace.
_USER_ERRORS = (
    ModeMismatchError,
    MissingCheckpointError,
    MissingOutputError,
    MissingConnectorError,
    UnreachableRootError,
    UsageError,
    LayoutMismatchError,
)


def open_source(spark: SparkSession, args: Namespace) -> MessageSource:
    """Build the message source from `--source` and its related options."""
    if args.source.startswith("kafka://"):
        return KafkaSource(
            servers=args.source.removeprefix("kafka://"),
            starting=args.starting,
            max_messages_per_batch=args.max_per_batch,
            min_partitions=args.min_partitions,
            fail_on_data_loss=not args.allow_data_loss,
            client_settings=dict(args.kafka),
        )
    if args.source.startswith("archive:"):
        archive = LosslessArchive(Lake(spark, args.source.removeprefix("archive:")))
        return ArchiveSource(archive.path, args.starting, args.max_per_batch)
    return FileSource(args.source, args.starting, args.max_per_batch)


def _app(spark: SparkSession, args: Namespace) -> StreamApp:
    return StreamApp(open_source(spark, args), Lake(spark, args.lake), args.trigger)


def _get_landed_table(spark: SparkSession, args: Namespace) -> LandedTable:
    return Lake(spark, args.lake).landed(_FEEDS[args.feed])


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest feeds into the lake and record progress metrics for each batch."""
    app = _app(spark, args)
    feeds = [_FEEDS[topic] for topic in args.feeds or _FEEDS]
    if args.feeds and args.mode == "unified":
        raise UsageError("the unified table always holds all feeds")
    mode_handlers = {
        "hourly": lambda: land_feeds(app, feeds),
        "flat": lambda: land_feeds(app, feeds, partition_by=()),
        "validated": lambda: land_validated(app, feeds),
        "unified": lambda: run_streams([start_unified_landing(app)]),
    }
    with recording_progress(app):
        mode_handlers[args.mode]()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive all topics losslessly, or one topic as human-readable CSV."""
    app = _app(spark, args)
    archive = (
        TextArchive(app.lake, args.text) if args.text else LosslessArchive(app.lake)
    )
    run_streams([archive.start(app)])


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Log the batch ID, row count and a preview for each batch of listen events."""
    run_streams([start_monitor(_app(spark, args))])


def _update_views(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming queries that update the selected live views."""
    app = _app(spark, args)
    views = [all_views()[name](app.lake) for name in args.views]
    with recording_progress(app):
        run_streams(view.start(app, args.history) for view in views)


def _show_view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current snapshot of a live view."""
    return all_views()[args.view](Lake(spark, args.lake)).read()


def _report_progress(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report recorded batch metrics for the lake's streams, newest first."""
    return build_progress_report(Lake(spark, args.lake)).orderBy(F.desc("started_at"))


def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files and directories under the lake's root."""
    return list_tree(spark, args.lake, args.depth).orderBy("path")


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile landed feeds against the lossless archive and list mismatched hours."""
    lake = Lake(spark, args.lake)
    archive = LosslessArchive(lake)
    if not archive.has_batches():
        raise UsageError(f"there is no archive at {archive.path} to compare with")
    comparison_df = compare_with_messages(lake, archive.restore())
    return comparison_df.filter(~F.col("is_complete")).orderBy("topic", "date", "hour")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a landed table's small files into larger ones."""
    compact(
        _get_landed_table(spark, args),
        args.since,
        tolerated_surplus=args.tolerated_surplus,
    )


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a landed table's expired days with an hourly rollup and show the rollup."""
    retention = FeedRetention(Lake(spark, args.lake), _FEEDS[args.feed])
    retention.expire(args.before)
    return retention.summary().orderBy("date", "hour")


def _list_unused_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List orphan files that no table references, without deleting them."""
    return find_orphan_files(Lake(spark, args.lake))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite hourly partitions of a landed table with exported events."""
    backfill(
        read_feed(spark, args.data, _FEEDS[args.feed]), _get_landed_table(spark, args)
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a time range from a landed table."""
    return _get_landed_table(spark, args).read_range(args.start, args.end)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a data directory."""
    job = all_jobs()[args.job]
    settings = dict(args.set) | ({"lake_root": args.lake} if args.lake else {})
    try:
        options = parse_options(job, settings)
    except ValueError as error:
        raise UsageError(str(error)) from error
    return job(spark, args.data, **options)


def _print_jobs(name: str | None) -> None:
    """List all jobs, or describe one job and its parameters."""
    if name:
        job = all_jobs()[name]
        print(inspect.getdoc(job))
        for option in job_options(job).values():
            print(f"  --set {option.name}=... (default: {option.default})")
    else:
        for job_name, job in sorted(all_jobs().items()):
            print(f"{job_name}: {inspect.getdoc(job).splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_lake_options(command: ArgumentParser) -> None:
    root = os.environ.get(ROOT_ENV_VAR)
    command.add_argument(
        "--lake",
        default=root,
        required=not root,
        help=f"the lake's root; or set {ROOT_ENV_VAR}",
    )


def _add_stream_options(command: ArgumentParser) -> None:
    _add_lake_options(command)
    add = command.add_argument
    add(
        "--source",
        required=True,
        help="kafka://HOST:PORT, archive:LAKE or a Parquet path",
    )
    add(
        "--trigger",
        default=EVERY_MINUTE,
        help=f"an interval, or {AVAILABLE_NOW} to catch up and stop",
    )
    add("--starting", choices=["earliest", "latest"], default="earliest")
    add("--max-per-batch", type=int, help="messages from Kafka, or files from a folder")
    add(
        "--min-partitions",
        type=int,
        help="the least number of tasks that read from Kafka",
    )
    add(
        "--allow-data-loss",
        action="store_true",
        help="go on if Kafka dropped unread messages",
    )
    add(
        "--kafka",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="SETTING=VALUE",
    )


def _add_table_options(command: ArgumentParser) -> None:
    _add_lake_options(command)
    command.add_argument("feed", choices=_FEEDS)


def _add_result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tonelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add = add_command("ingest", _ingest, _add_stream_options).add_argument
    add("--feeds", nargs="+", choices=_FEEDS, help="default: all")
    add("--mode", choices=["hourly", "flat", "validated", "unified"], default="hourly")

    add_command("archive", _archive, _add_stream_options).add_argument(
        "--text", metavar="TOPIC"
    )
    add_command("monitor", _monitor, _add_stream_options).set_defaults(
        starting="latest"
    )

    add = add_command("follow", _update_views, _add_stream_options).add_argument
    add("views", nargs="+", choices=all_views())
    add("--history", help="the data folder with the past events; default: the lake")

    add = add_command(
        "show", _show_view, _add_lake_options, _add_result_options
    ).add_argument
    add("view", choices=all_views())

    add_command("progress", _report_progress, _add_lake_options, _add_result_options)
    add_command("verify", _verify, _add_lake_options, _add_result_options)
    add_command("unused", _list_unused_files, _add_lake_options, _add_result_options)

    add = add_command(
        "inventory", _inventory, _add_lake_options, _add_result_options
    ).add_argument
    add("--depth", type=int, help="default: all depths")

    add = add_command("compact", _compact, _add_table_options).add_argument
    add("--since", type=date.fromisoformat, help="the first day to look at")
    add(
        "--tolerated-surplus",
        type=float,
        default=0.0,
        help="the share of extra files to leave",
    )

    add = add_command(
        "expire", _expire, _add_table_options, _add_result_options
    ).add_argument
    add(
        "--before", type=date.fromisoformat, required=True, help="the first day to keep"
    )

    add_command("backfill", _backfill, _add_table_options).add_argument(
        "--data", required=True
    )

    add = add_command(
        "extract", _extract, _add_table_options, _add_result_options
    ).add_argument
    add(
        "start",
        type=datetime.fromisoformat,
        help="an ISO time, UTC by default; included",
    )
    add(
        "end", type=datetime.fromisoformat, help="an ISO time, UTC by default; excluded"
    )

    add = add_command("run", _run, _add_result_options).add_argument
    add("job", choices=all_jobs(), metavar="JOB", help="see `tonelake jobs`")
    add("--data", required=True, help="a folder of exported tables, or a lake's root")
    add("--lake", help="where the job keeps its tables; default: a scratch folder")
    add(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )

    add_command("jobs", _print_jobs).add_argument(
        "job", nargs="?", choices=all_jobs(), metavar="JOB"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        _print_jobs(args.job)
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
