"""Skew-safe window operations over the ordered rows of each key.

A plain window sends all rows of a busy account or session to a single task. These operators split
such hot keys into consecutive slices, compute within each slice, and pass only per-slice aggregates
through the per-key window. Results do not depend on the slice boundaries.

Keys and ordering columns must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName, floor_div
from tonelake.operators.rows import union_all
from tonelake.session import task_count, task_count_for_rows
from tonelake.storage.scratch import stage

# A key with at most this many rows is not worth splitting, regardless of its share of the input.
CROWDED_ROWS = 10_000
MIN_RANGE_ROWS = 2_500


@dataclass(frozen=True)
class Running:
    """A running aggregate of a value, with a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: ColumnOrName) -> "Running":
        """Create a running sum, which is 0 when there are no values."""
        return cls(
            value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def max(cls, value: ColumnOrName) -> "Running":
        """Create a running maximum."""
        return cls(value, F.max, F.greatest)

    @classmethod
    def min(cls, value: ColumnOrName) -> "Running":
        """Create a running minimum."""
        return cls(value, F.min, F.least)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and ordered by `order`; build with `of` or `in_slices`.

    `whole` holds the rows of keys that have been counted and are small enough for a plain window.
    `sliced` rows have a `_slice` ID that is non-decreasing in sort order within their key. If
    `tasks` is set, `_slice` is also the row's target partition ID.
    """

    keys: list[str]
    order: list[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def of(cls, events: DataFrame, key: str, *order: str) -> "Sequences":
        """Build sequences from arbitrarily skewed events, dropping duplicate rows.

        A key with more than one task's share of the rows is evenly range-partitioned, even when
        many rows share a timestamp. All other keys take a single shuffle. `events` is counted
        first, so it should be a scan or a materialized result.
        """
        hot_key_counts = _find_hot_keys(events, key)
        is_hot_key = F.col(key).isin(*hot_key_counts)
        unsliced = events.filter(~is_hot_key).repartition(key).distinct()
        if not hot_key_counts:
            return cls([key], list(order), unsliced)

        # Range boundaries can change between evaluations, so stage the partitioned rows.
        n_partitions = task_count_for_rows(
            events.sparkSession, sum(hot_key_counts.values()), MIN_RANGE_ROWS
        )
        partitioned = (
            events.filter(is_hot_key)
            .distinct()
            .repartitionByRange(n_partitions, key, *order)
        )
        sliced = stage(partitioned.withColumn("_slice", F.spark_partition_id()))
        return cls([key], list(order), unsliced, sliced, n_partitions)

    @classmethod
    def in_slices(
        cls, rows: DataFrame, keys: Sequence[str], order: str, width: int
    ) -> "Sequences":
        """Build sequences in fixed-width slices of an integer of known density, such as an offset.

        `rows` is read twice, so it should be materialized or end in a shuffle, which Spark reuses.
        """
        # A nullable slice ID would add a null check to only one read, preventing shuffle reuse.
        slice_id = F.ifnull(floor_div(order, width), F.lit(0))
        return cls(list(keys), [order], sliced=rows.withColumn("_slice", slice_id))

    def with_next(self) -> DataFrame:
        """Add `next`, a struct of the following row's ordering columns, null for a key's last row.

        The combination of ordering columns must be unique within each key.
        """
        running_min = Running.min(F.struct(*self.order))
        return self._extend({"next": running_min}, F.desc, _preceding_value)

    def with_previous(self) -> DataFrame:
        """Add `previous`, a struct of the preceding row's ordering columns; see `with_next`."""
        running_max = Running.max(F.struct(*self.order))
        return self._extend({"previous": running_max}, F.asc, _preceding_value)

    def with_running(
        self,
        measures: dict[str, Running],
        descending: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Add running aggregates per key, up to and including the current row and its ties.

        `strict` excludes the current row and its ties, and needs a single integer ordering column.
        """

        def running_aggregate(measure: Running, in_order: WindowSpec) -> Column:
            frame = in_order.rangeBetween(
                Window.unboundedPreceding, -1 if strict else 0
            )
            return measure.aggregate(measure.value).over(frame)

        return self._extend(
            measures, F.desc if descending else F.asc, running_aggregate
        )

    def _extend(
        self,
        measures: dict[str, Running],
        direction: Callable[[str], Column],
        window_fn: Callable[[Running, WindowSpec], Column],
    ) -> DataFrame:
        """Combine each measure's per-slice `window_fn` result with the carry of earlier slices."""

        def build_columns(
            partition_cols: list[str], get_carry: Callable[[str], Column]
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, self.order)
            )
            return {
                n: m.combine(get_carry(n), window_fn(m, window))
                for n, m in measures.items()
            }

        parts = []
        if self.whole is not None:
            parts.append(
                self.whole.withColumns(build_columns(self.keys, lambda _: F.lit(None)))
            )
        if self.sliced is not None:
            slice_key = [*self.keys, "_slice"]
            preceding_slices = _preceding_rows_window(
                Window.partitionBy(*self.keys).orderBy(direction("_slice"))
            )
            slice_aggs = [
                m.aggregate(m.value).alias(name) for name, m in measures.items()
            ]
            carry_cols = {
                name: m.aggregate(name).over(preceding_slices)
                for name, m in measures.items()
            }
            carries = (
                self.sliced.groupBy(*slice_key).agg(*slice_aggs).withColumns(carry_cols)
            )
            combined = self._with_carries(carries, slice_key).withColumns(
                build_columns(slice_key, F.col)
            )
            parts.append(
                combined.select(*self.sliced.columns, *measures).drop("_slice")
            )
        return union_all(parts)

    def _with_carries(self, carries: DataFrame, slice_key: list[str]) -> DataFrame:
        if self.tasks is None:
            return self.sliced.join(carries, slice_key)
        # Safe to broadcast: there are fewer hot keys than tasks and fewer range boundaries than
        # tasks, so there are under two carry rows per task.
        joined = self.sliced.join(F.broadcast(carries), slice_key)
        return joined.repartitionById(self.tasks, "_slice")


def _find_hot_keys(events: DataFrame, key: str) -> dict:
    """Return the row counts of keys that exceed both one task's share and `CROWDED_ROWS`.

    There are fewer such keys than tasks, so they are safe to collect.
    """
    key_counts = events.groupBy(key).count()
    rows_per_task = key_counts.agg(
        F.sum("count") / task_count(events.sparkSession)
    ).scalar()
    hot_keys = key_counts.filter(
        F.col("count") > F.greatest(rows_per_task, F.lit(CROWDED_ROWS))
    )
    return dict(hot_keys.collect())


def _preceding_value(measure: Running, in_order: WindowSpec) -> Column:
    return F.lag(measure.value).over(in_order)


def _preceding_rows_window(in_order: WindowSpec) -> WindowSpec:
    return in_order.rowsBetween(Window.unboundedPreceding, -1)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, *count_cols: str
) -> DataFrame:
    """Merge a key's spans (`start_ts`, `end_ts`) that overlap or are at most `gap_ms` apart.

    The `count_cols` are summed. Spans that start in the same time bucket of width `gap_ms` always
    merge, so they are pre-aggregated and the window processes one row per key and bucket.
    """
    span_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    buckets = spans.groupBy(*keys, floor_div("start_ts", gap_ms).alias("_slot")).agg(
        *span_aggs
    )

    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("end_ts").over(_preceding_rows_window(window))
    with_gap_flags = buckets.withColumn(
        "_breaks", F.col("start_ts") - previous_max_end > gap_ms
    )
    with_run_ids = with_gap_flags.withColumn("_run", F.count_if("_breaks").over(window))
    return with_run_ids.groupBy(*keys, "_run").agg(*span_aggs).drop("_run")


def exact_medians(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    slice_width: int = 65_536,
) -> DataFrame:
    """Compute each key's exact `median` from one row per integer value with its frequency.

    For an even count it is the mean of the two middle values. Spark's built-in `median` would hold
    all of a key's values in one task; here only the slices that contain the median are sorted.
    """

    def contains_median(count_col: str) -> Column:
        return F.col("_total").between(
            2 * F.col("_before"), 2 * (F.col("_before") + F.col(count_col))
        )

    sliced = histogram.withColumn("_slice", floor_div(value, slice_width))
    slice_counts = sliced.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_count"))
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_count").over(key_window.orderBy("_slice")) - F.col(
        "_count"
    )
    slice_offsets = slice_counts.withColumns(
        {"_total": F.sum("_count").over(key_window), "_before": preceding_count}
    )

    candidates = sliced.join(
        slice_offsets.filter(contains_median("_count")), [*keys, "_slice"]
    )
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    ranked = candidates.withColumn(
        "_before", F.col("_before") + cumulative_weight - F.col(weight)
    )
    return (
        ranked.filter(contains_median(weight))
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
