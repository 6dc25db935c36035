"""Compact the small files produced by streaming writes into fewer, larger files."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.numbers import ceil_div
from tonelake.operators.joins import skew_safe_join
from tonelake.plans.ingestion.rehearsals import create_replay_app
from tonelake.session import task_count
from tonelake.storage.landed import LandedTable, LayoutMismatchError
from tonelake.storage.layout import TARGET_FILE_BYTES, partition_name
from tonelake.storage.scratch import stage
from tonelake.storage.sink_log import Switch
from tonelake.streaming.ingest import land_feeds

MAX_BYTES_PER_STEP = 1 << 40


class CompactionMismatchError(RuntimeError):
    """Raised when row counts differ between the compacted files and the original files."""


def partition_sizes(rows_with_files: DataFrame, keys: list[str]) -> DataFrame:
    """Return `n_files`, `n_bytes` and `n_rows` per partition without reading any data columns."""
    files = rows_with_files.groupBy(*keys, "file_path", "file_size").count()
    return files.groupBy(*keys).agg(
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.sum("count").alias("n_rows"),
    )


def compact(
    table: LandedTable,
    since: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    tolerated_surplus: float = 0.0,
    step_bytes: int = MAX_BYTES_PER_STEP,
) -> DataFrame:
    """Rewrite fragmented partitions into files of about `target_bytes`.

    `since` is the earliest partition date to consider. A partition is skipped unless its file count
    exceeds the target count by more than the fraction `tolerated_surplus`. Work is committed in
    steps of about `step_bytes`, so an interruption loses at most one step. Each step validates row
    counts before committing the new files. Returns the `partition_sizes` from before compaction.
    """
    base_version = table.version()
    keys = table.partition_by
    if since and "date" not in keys:
        raise LayoutMismatchError(f"{table.path} has no days to choose from")
    rows = table.read_with_files().filter(
        F.col("date") >= str(since) if since else F.lit(True)
    )
    sizes_before = stage(partition_sizes(rows, keys))
    targets = sizes_before.withColumn("n_wanted", ceil_div("n_bytes", target_bytes))
    plan = targets.filter(
        F.col("n_files") > F.col("n_wanted") * (1 + tolerated_surplus)
    )
    for first, last, max_files in _plan_steps(plan, keys, step_bytes):
        in_step = partition_name(keys).between(first, last)
        _compact_step(
            table, base_version, rows.filter(in_step), plan.filter(in_step), max_files
        )
        base_version = Switch(
            base_version.number + 1, rewrites=base_version.rewrites + 1
        )
    return sizes_before


def _plan_steps(
    plan: DataFrame, keys: list[str], step_bytes: int
) -> Iterator[tuple[str, str, int]]:
    """Yield each step's first and last partition and its largest per-partition file target."""
    partition = partition_name(keys)
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy(partition))
    steps = plan.withColumn("step", ceil_div(cumulative_bytes, step_bytes)).groupBy(
        "step"
    )
    for step in sorted(
        steps.agg(F.min(partition), F.max(partition), F.max("n_wanted")).collect()
    ):
        yield step[1:]


def _compact_step(
    table: LandedTable,
    base_version: Switch,
    rows: DataFrame,
    plan: DataFrame,
    max_files: int,
) -> None:
    keys = table.partition_by

    def validate_row_counts(written: DataFrame) -> None:
        expected = plan.select(*keys, "n_rows")
        counts = (
            written.groupBy(*keys)
            .agg(-F.count("*"))
            .toDF(*expected.columns)
            .union(expected)
        )
        count_diffs = counts.groupBy(*keys).agg(F.sum("n_rows").alias("rows_missing"))
        if mismatch := count_diffs.filter(F.col("rows_missing") != 0).first():
            raise CompactionMismatchError(
                f"{table.path} was left as it is: {mismatch.asDict()}"
            )

    files = rows.select(*keys, "file_path").distinct()
    old_files = (
        skew_safe_join(files, plan.select(*keys), keys, "semi") if keys else files
    )
    table.rewrite(
        base_version,
        _deal_into_files(rows, plan, keys, max_files),
        old_files,
        validate_row_counts,
    )


def _deal_into_files(
    rows: DataFrame, plan: DataFrame, keys: list[str], most: int
) -> DataFrame:
    """Distribute each table partition evenly across `n_wanted` tasks, one per output file.

    Rows are hashed by source file and row index, which is deterministic across task retries and
    distinguishes duplicate rows.
    """
    position_hash = F.xxhash64("file_path", "row_index")
    if not keys:
        return rows.repartition(most, position_hash)
    n_tasks = max(most, task_count(rows.sparkSession))
    first_task = (
        F.sum("n_wanted").over(Window.orderBy(partition_name(keys))).alias("first_task")
    )
    planned = skew_safe_join(rows, plan.select(*keys, "n_wanted", first_task), keys)
    bucket = F.pmod(position_hash, F.col("n_wanted"))
    return planned.repartitionById(
        n_tasks, ((F.col("first_task") + bucket) % n_tasks).cast("int")
    )


def compact_listen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land listens in several batches, compact them, and compare each partition's file counts."""
    app = create_replay_app(spark, data_dir, LISTENS.topic)
    land_feeds(app, [LISTENS])
    table = app.lake.landed(LISTENS)
    keys = table.partition_by
    stats_before = compact(table).select(*keys, F.col("n_files").alias("files_before"))
    by_partition = table.read_with_files().groupBy(*keys)
    stats_after = by_partition.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("userId").alias("n_users"),
        F.count_distinct("file_path").alias("files_after"),
    )
    comparison = skew_safe_join(stats_after, stats_before, keys)
    return comparison.select(*keys, "n_rows", "n_users", "files_before", "files_after")
