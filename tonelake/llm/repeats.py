"""Exact deduplication of long substrings using a distributed merge sort of suffixes.

1. Split each text into blocks of windows that share an anchor (see `anchors`). A block with a
   unique core hash contains no duplicate window, so its suffix does not need to be sorted.
2. Sort the remaining anchors' suffixes into runs, range-partition the runs at sampled splitters and
   shuffle the front-coded segments. Each suffix is truncated at the end of its block and followed
   by the block's reversed bytes before the anchor, so no task needs another task's text.
3. Merge the segments of each range with a loser tree. The longest common prefix (LCP) lengths from
   the merge, together with those of the reversed bytes, identify exactly which windows are equal.

Identical blocks are deduplicated within each run. Hot cores, which occur in many distinct contexts,
are detected in the sample. To mitigate skew, their blocks are repeatedly halved, which lengthens
their cores, until they are distributed across the ranges.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tonelake.llm import batches
from tonelake.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    Blocks,
    core_length,
    find_blocks,
)
from tonelake.llm.corpus import DOC_KEY, bounded_sample, doc_key_columns, sanitize_text
from tonelake.llm.sorted_runs import common_prefix, front_encode, merge_runs
from tonelake.operators.joins import skew_safe_join
from tonelake.session import task_count
from tonelake.storage.scratch import stage

SAMPLES_PER_RANGE = 48
MIN_HOT_KEY_SAMPLES = 8

_SPAN_COLUMNS = "doc_id bigint, text_hash bigint, start int, end int"
_ENTRY_FIELDS = "shared: int, tail: binary, ahead: int, doc_id: bigint, text_hash: bigint, place: int"
_EXCHANGE_COLUMNS = (
    f"part bigint, piece array<struct<{_ENTRY_FIELDS}>>, {_SPAN_COLUMNS}"
)
_RESULT_COLUMNS = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    run_entries: int = 60_000,
    max_samples: int = 100_000,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; a match never spans
    a document boundary. Each output row has the `doc_id`, the original UTF-8 length `n_bytes`, the
    maximal removed `spans` and the `kept` bytes, which may be split mid-character. Null texts are
    treated as empty, duplicate rows match each other, null or duplicate ids are allowed, and other
    columns are ignored. Texts are never truncated, and empty input yields no rows.

    `run_entries` is the number of suffixes a task holds in memory at once, and `max_samples` caps
    the sample used to choose splitters. Neither affects the result.
    """
    if not MIN_WINDOW <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must lie between {MIN_WINDOW} and {MAX_WINDOW}")
    spark = docs.sparkSession
    texts = docs.select(
        *doc_key_columns(), sanitize_text().cast("binary").alias("text")
    )
    candidates = stage(_find_candidate_blocks(texts, min_length))
    partitioner = _route(texts, candidates, min_length, run_entries, max_samples)
    sort = partial(_sort_runs, spark.sparkContext.broadcast(partitioner), run_entries)

    # Both joins against the texts have the same form, so Spark shuffles the texts only once.
    runs = batches.map_batches(
        skew_safe_join(texts, candidates, DOC_KEY), sort, _EXCHANGE_COLUMNS
    )
    task_id = F.pmod("part", F.lit(task_count(spark))).cast("int")
    shuffled = runs.repartitionById(task_count(spark), task_id).sortWithinPartitions(
        "part"
    )
    merge = partial(_merge_parts, min_length, run_entries)
    duplicate_spans = batches.map_batches(shuffled, merge, _SPAN_COLUMNS)
    spans = duplicate_spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return batches.map_batches(
        skew_safe_join(texts, spans, DOC_KEY, "left"), _remove_spans, _RESULT_COLUMNS
    )


@dataclass(frozen=True)
class SuffixPartitioner:
    """Converts blocks to suffixes and assigns them to range partitions for merging.

    Suffixes with the same core always share a partition. If the sample is too small to produce
    task-sized ranges, each range is hash-partitioned by core into several `shards`.
    """

    window: int
    crowded: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()
    shards: int = 1

    def suffixes(
        self, text: bytes, first: int, anchor: int, last: int
    ) -> Iterator[tuple]:
        """Yield `(core, sort_key, suffix_length, offset)` for each suffix of a block.

        The sort key begins with the `suffix_length` bytes of `text` starting at `offset`.
        """
        stack = [(anchor + core_length(self.window) - self.window, anchor)]
        while stack:
            min_start, max_start = stack.pop()
            start = max(first, min_start)
            end = min(last, max_start) + self.window
            if end - start < self.window:
                continue
            core = text[max_start : min_start + self.window]
            if min_start < max_start and core in self.crowded:
                middle = min_start + (max_start - min_start) // 2
                stack += [(min_start, middle), (middle + 1, max_start)]
            else:
                yield core, text[max_start:end] + text[start:max_start][
                    ::-1
                ], end - max_start, max_start

    def part(self, core: bytes) -> int:
        """Return the partition id for a core."""
        return (
            bisect_right(self.splitters, core) * self.shards
            + xxh3_64_intdigest(core) % self.shards
        )


def _find_candidate_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's `blocks` whose core may repeat, omitting documents with none."""
    offset_fields = ", ".join(f"{name} int" for name in Blocks._fields)
    schema = f"doc_id bigint, text_hash bigint, core bigint, {offset_fields}"
    blocks = batches.map_batches(texts, partial(_hash_blocks, window), schema)
    occurrences = F.sum(F.when(F.col("through") > F.col("last"), 2).otherwise(1))
    duplicate_cores = (
        blocks.groupBy("core")
        .agg(occurrences.alias("seen"))
        .filter("seen > 1")
        .select("core")
    )
    candidates = skew_safe_join(blocks, duplicate_cores, ["core"], "semi")
    return candidates.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct(*Blocks._fields)).alias("blocks")
    )


def _hash_blocks(window: int, rows: Iterable[pa.RecordBatch]) -> Iterator[list]:
    length = core_length(window)
    for batch in batches.slice_text_batches(rows):
        data, doc_offsets = batches.to_byte_buffer(batch["text"])
        doc_indices, blocks = find_blocks(data, doc_offsets, window)
        content = data.tobytes()
        core_hashes = [
            xxh3_64_intdigest(content[pos : pos + length])
            for pos in blocks.anchor.tolist()
        ]
        yield [
            *batch.select(DOC_KEY).take(doc_indices).columns,
            np.array(core_hashes, np.uint64).view(np.int64),
            *(offsets - doc_offsets[doc_indices] for offsets in blocks),
        ]


def _route(
    texts: DataFrame,
    suspects: DataFrame,
    window: int,
    run_entries: int,
    max_samples: int,
) -> SuffixPartitioner:
    """Choose splitters and detect hot cores from a bounded sample of the candidate blocks."""
    blocks = suspects.select(*DOC_KEY, F.inline("blocks"))
    n_partitions = max(
        4 * task_count(texts.sparkSession), math.ceil(blocks.count() / run_entries)
    )
    sample_size = min(max_samples, n_partitions * SAMPLES_PER_RANGE)
    sampled = F.broadcast(bounded_sample(blocks, sample_size, *DOC_KEY, "anchor"))
    anchor = F.col("anchor") - F.col("first")
    last = F.col("last") - F.col("first")
    content = F.substring("text", F.col("first") + 1, last + window)
    excerpts = (
        skew_safe_join(texts, sampled, DOC_KEY)
        .select(content, anchor, last)
        .distinct()
        .collect()
    )

    partitioner = SuffixPartitioner(window)
    while True:
        suffixes = {
            s[:3]
            for text, *offsets in excerpts
            for s in partitioner.suffixes(bytes(text), 0, *offsets)
        }
        cores = sorted(core for core, _, _ in suffixes)
        limit = max(MIN_HOT_KEY_SAMPLES, len(cores) // n_partitions)
        hot_cores = {core for core, count in Counter(cores).items() if count > limit}
        if hot_cores <= partitioner.crowded:
            break
        partitioner = replace(partitioner, crowded=partitioner.crowded | hot_cores)
    splitters = tuple(cores[limit::limit])
    return replace(
        partitioner,
        splitters=splitters,
        shards=math.ceil(n_partitions / (len(splitters) + 1)),
    )


def _iter_struct_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of structs as a list of tuples, treating null lists as empty."""
    items = zip(*(field.to_pylist() for field in lists.flatten().flatten()))
    for length in lists.value_lengths().fill_null(0).to_pylist():
        yield list(islice(items, length))


def _iter_suffix_entries(
    routing: SuffixPartitioner, rows: Iterable[pa.RecordBatch], spans: list
) -> Iterator[tuple]:
    """Yield a partition id and `(sort_key, suffix_length, doc_id, text_hash, offset)` per suffix.

    A block immediately followed by copies of itself is a known duplicate, so the span covering the
    block and its copies is appended to `spans`.
    """
    for batch in batches.slice_text_batches(rows):
        documents = zip(*(batch[name].to_pylist() for name in (*DOC_KEY, "text")))
        for (*doc_key, text), blocks in zip(
            documents, _iter_struct_lists(batch["blocks"])
        ):
            for first, anchor, last, last_repeat in blocks:
                if last_repeat > last:
                    spans.append((*doc_key, first, last_repeat + routing.window))
                for core, sort_key, suffix_length, offset in routing.suffixes(
                    text, first, anchor, last
                ):
                    yield routing.part(core), (
                        sort_key,
                        suffix_length,
                        *doc_key,
                        offset,
                    )


def _deduplicate_entries(entries: Iterable[tuple], spans: list) -> Iterator[tuple]:
    """Deduplicate sorted entries, recording every occurrence of a duplicate in `spans`."""
    for (sort_key, suffix_length), group in groupby(entries, itemgetter(0, 1)):
        first, *duplicates = group
        for *_, doc_id, text_hash, offset in [first, *duplicates] if duplicates else ():
            spans.append(
                (
                    doc_id,
                    text_hash,
                    offset + suffix_length - len(sort_key),
                    offset + suffix_length,
                )
            )
        yield first


def _sort_runs(
    routing: Broadcast, run_entries: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the front-coded segments of sorted runs and the duplicate spans found within each run.

    The spans go through the same shuffle under negative partition ids, so runs are built only once.
    """
    spans = []
    entries = _iter_suffix_entries(routing.value, rows, spans)
    while run := sorted(
        islice(entries, run_entries), key=lambda item: (item[0], item[1][0])
    ):
        segments = {
            partition_id: list(
                front_encode(_deduplicate_entries(map(itemgetter(1), segment), spans))
            )
            for partition_id, segment in groupby(run, itemgetter(0))
        }
        yield [list(segments), list(segments.values()), *4 * [[None] * len(segments)]]
        if spans:
            yield [
                -1 - np.arange(len(spans)),
                [None] * len(spans),
                *map(list, zip(*spans)),
            ]
            spans.clear()


def _merge_parts(
    window: int, run_entries: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    """Pass through known duplicate spans and yield those found by merging each partition."""

    def split_by_partition() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in rows:
            partition_ids = np.maximum(batch["part"].to_numpy(), -1)
            for partition_id, start, count in zip(
                *np.unique(partition_ids, return_index=True, return_counts=True)
            ):
                yield partition_id, batch.slice(start, count)

    for partition_id, group in groupby(split_by_partition(), itemgetter(0)):
        if partition_id < 0:
            yield from (batch.columns[2:] for _, batch in group)
        else:
            segments = (
                segment
                for _, batch in group
                for segment in _iter_struct_lists(batch["piece"])
            )
            yield from _merge_part(segments, window, run_entries)


def _merge_part(
    segments: Iterable[list[tuple]], window: int, run_entries: int
) -> Iterator[list]:
    """Merge one partition's segments and yield its duplicate spans.

    A heavily duplicated block can appear in every run. To bound memory, the segments are compacted
    into one deduplicated run whenever more than `2 * run_entries` new entries have accumulated.
    """
    runs, n_new = [], 0
    for segment in segments:
        runs.append(iter(segment))
        n_new += len(segment)
        if n_new > 2 * run_entries:
            spans = []
            entries = (
                (sort_key, *payload) for _, sort_key, payload in merge_runs(runs)
            )
            runs, n_new = [
                iter(list(front_encode(_deduplicate_entries(entries, spans))))
            ], 0
            if spans:
                yield list(map(list, zip(*spans)))

    forward_lcp, sort_keys, payloads = zip(*merge_runs(runs))
    suffix_lengths, doc_ids, text_hashes, offsets = zip(*payloads)
    nearest, farthest = repeated_windows(
        np.array(forward_lcp), sort_keys, np.array(suffix_lengths), window
    )
    matched = np.flatnonzero(farthest >= 0)
    offsets = np.array(offsets)
    doc_keys = (
        pa.array(column, pa.int64()).take(matched) for column in (doc_ids, text_hashes)
    )
    yield [
        *doc_keys,
        (offsets - farthest)[matched],
        (offsets - nearest + window)[matched],
    ]


def repeated_windows(
    forward_lcp: np.ndarray,
    sort_keys: tuple[bytes, ...],
    suffix_lengths: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's lookback to its nearest and farthest duplicate windows, or -1.

    Two windows starting `lookback` bytes before their suffixes are equal if the suffixes share a
    prefix of `window - lookback` bytes and their reversed left contexts share `lookback` bytes.
    Each condition splits one sort order into equivalence classes, and windows are equal when both
    of their classes match.
    """
    left_contexts = [
        sort_key[length:]
        for sort_key, length in zip(sort_keys, suffix_lengths.tolist())
    ]
    order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    adjacent_pairs = pairwise([b"", *map(left_contexts.__getitem__, order)])
    backward_lcp = np.array([common_prefix(*pair) for pair in adjacent_pairs])
    ranks = np.argsort(order)
    context_lengths = np.array(list(map(len, left_contexts)))

    nearest, farthest = np.full((2, len(sort_keys)), -1)
    for lookback in range(context_lengths.max() + 1):
        candidates = np.flatnonzero(
            (context_lengths >= lookback) & (suffix_lengths >= window - lookback)
        )
        forward_classes = np.cumsum(forward_lcp < window - lookback)[candidates]
        backward_classes = np.cumsum(backward_lcp < lookback)[ranks[candidates]]
        classes = forward_classes * (len(sort_keys) + 1) + backward_classes
        class_order = np.argsort(classes, kind="stable")
        pairs = np.flatnonzero(np.diff(classes[class_order]) == 0)
        duplicates = candidates[class_order[np.concatenate([pairs, pairs + 1])]]
        nearest[duplicates[nearest[duplicates] < 0]] = lookback
        farthest[duplicates] = lookback
    return nearest, farthest


def _remove_spans(rows: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches.slice_text_batches(rows):
        texts = batch["text"].to_pylist()
        removed_spans = []
        cleaned_texts = []
        for text, spans in zip(texts, _iter_struct_lists(batch["spans"])):
            bounds = []
            for start, end in sorted(spans):
                if bounds and start <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += [start, end]
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            cleaned_texts.append(
                b"".join(
                    text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], None])
                )
            )
        yield [batch["doc_id"], list(map(len, texts)), removed_spans, cleaned_texts]
