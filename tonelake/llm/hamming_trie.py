"""Link 64-bit keys within a Hamming distance using a binary trie self-join.

Keys that differ in at most `r` bits match in at least one of `r + 1` blocks. For each block, the
keys are rotated to put that block first. The top levels of the resulting trie must match exactly,
so each sub-trie below them is an independent task. Skewed sub-tries are split with extra levels
built from parities of the key's bits, and each pair of those nodes within the distance limit
becomes a task. Parities split even a dense cluster evenly, and never differ in more bits than the
keys do.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.llm.batches import map_batches
from tonelake.session import task_count

TOP_LEVELS = 16
PARITY_LEVELS = 16
PAIR_BATCH_SIZE = 1 << 17


def spanning_edges(
    keys: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Return edges (`key`, `other`) spanning each connected component of the near-key graph.

    `keys` must be a materialized table with one distinct `key` per row. Each task reduces its
    edges to a spanning forest, so a dense cluster never emits all of its pairs. Sub-tries with
    more than `split_threshold` keys and over twice the mean size are split, which does not affect
    connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    cells = _assign_cells(
        _assign_buckets(keys, max_distance), max_distance, split_threshold
    )
    n_partitions = task_count(keys.sparkSession)
    sorted_cells = cells.repartition(n_partitions, "cell").sortWithinPartitions("cell")
    return map_batches(
        sorted_cells, partial(_link_cells, max_distance), "key bigint, other bigint"
    )


def _assign_buckets(keys: DataFrame, max_distance: int) -> DataFrame:
    """Assign each key one `bucket` per rotation, encoding the rotation and the trie prefix."""
    width = 64 // (max_distance + 1)
    prefix_mask = (1 << min(width, TOP_LEVELS)) - 1
    buckets = [
        F.shiftrightunsigned("key", block * width).bitwiseAND(prefix_mask)
        + (block << TOP_LEVELS)
        for block in range(max_distance + 1)
    ]
    return keys.select("key", F.explode(F.array(*buckets)).alias("bucket"))


def _assign_cells(
    bucketed: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Replicate each key to every `cell` (pair of trie nodes) it belongs to, with its `side`."""
    sizes = bucketed.groupBy("bucket").count()
    capacity = F.greatest(
        sizes.agg(2 * F.avg("count")).scalar(), F.lit(split_threshold)
    )
    levels = F.least(
        F.ceil(F.log2(F.col("count") / capacity)), F.lit(PARITY_LEVELS)
    ).cast("int")
    skewed_buckets = sizes.select("bucket", levels.alias("levels")).filter("levels > 0")

    # Safe to broadcast: each rotation has at most 2 ** TOP_LEVELS buckets.
    with_levels = bucketed.join(F.broadcast(skewed_buckets), "bucket", "left").fillna(
        0, "levels"
    )
    nodes = with_levels.select(
        "bucket", "key", "levels", _parity_bits("key", "levels").alias("node")
    )
    cell = (
        F.shiftleft("bucket", 2 * PARITY_LEVELS)
        + F.shiftleft(F.least("node", "partner"), PARITY_LEVELS)
        + F.greatest("node", "partner")
    )
    side = F.col("node") > F.col("partner")
    with_flips = nodes.withColumn(
        "flip", F.explode(_bit_flip_masks(F.col("levels"), max_distance))
    )
    node_pairs = with_flips.withColumn(
        "partner", F.col("node").bitwiseXOR(F.col("flip"))
    )
    return node_pairs.select(cell.alias("cell"), side.alias("side"), "key")


def _bit_flip_masks(width: Column, max_distance: int) -> Column:
    """Return all `width`-bit masks with at most `max_distance` bits set."""
    masks = np.flatnonzero(
        np.bitwise_count(np.arange(1 << PARITY_LEVELS)) <= max_distance
    )
    counts_by_width = np.searchsorted(masks, 1 << np.arange(PARITY_LEVELS + 1))
    mask_array = F.split(F.lit(" ".join(map(str, masks))), " ").cast("array<bigint>")
    return F.slice(mask_array, 1, F.get(F.lit(counts_by_width.tolist()), width))


def _parity_bits(key: str, width: str) -> Column:
    """XOR-fold the key to `width` bits, so each input bit affects exactly one output bit."""
    shifts = f"sequence(0, 63, {width})"
    folded = f"aggregate({shifts}, 0L, (bits, shift) -> bits ^ shiftrightunsigned({key}, shift))"
    return F.expr(f"if({width} = 0, 0L, {folded} & (shiftleft(1L, {width}) - 1))")


def _link_cells(max_distance: int, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for cells, sides, keys in _rebatch_by_cell(batches):
        keys = keys.view(np.uint64)
        order = np.lexsort((keys, sides, cells))
        cells = cells[order]
        sides = sides[order]
        keys = keys[order]
        starts = np.flatnonzero(
            np.r_[True, (cells[1:] != cells[:-1]) | (sides[1:] != sides[:-1])]
        )
        trie = Trie.build(keys, starts)

        # Root `i` covers the keys starting at `starts[i]`. A cell has one root, or one per side.
        root_cells = cells[starts]
        node_mask = (1 << PARITY_LEVELS) - 1
        self_pairs = np.flatnonzero(
            (root_cells ^ root_cells >> PARITY_LEVELS) & node_mask == 0
        )
        cross_pairs = np.flatnonzero(root_cells[1:] == root_cells[:-1])
        parents = np.arange(len(keys))
        for matches in trie.join(
            np.r_[self_pairs, cross_pairs],
            np.r_[self_pairs, cross_pairs + 1],
            max_distance,
        ):
            _union_sets(parents, *matches)
        parents = _find(parents, np.arange(len(keys)))
        non_roots = np.flatnonzero(parents != np.arange(len(keys)))
        yield [keys[non_roots].view(np.int64), keys[parents[non_roots]].view(np.int64)]


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rebatch input sorted by cell (the first column) so that no cell spans two batches."""
    buffer: list[list[np.ndarray]] = []
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if boundary := np.searchsorted(columns[0], columns[0][-1]):
            yield [
                np.concatenate(parts)
                for parts in zip(*buffer, [c[:boundary] for c in columns])
            ]
            buffer = []
        buffer.append([column[boundary:] for column in columns])
    if buffer:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


@dataclass(frozen=True)
class Trie:
    """A forest of path-compressed binary tries, stored as arrays with one entry per node.

    `path` is a node's bit prefix and `known` is the mask for that prefix. An internal node's
    children are `child` and `child + 1`. For a leaf, `child` is -1 and `first` is its key's index.
    """

    path: np.ndarray
    known: np.ndarray
    child: np.ndarray
    first: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray) -> "Trie":
        """Build one trie per run of sorted, distinct keys, with the roots stored first."""
        low = starts
        high = np.r_[starts[1:], len(keys)] - 1
        levels, n_nodes = [], 0
        while len(low):
            suffix_mask = keys[low] ^ keys[high]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            n_nodes += len(low)
            child = np.where(is_internal, n_nodes + 2 * np.cumsum(is_internal) - 2, -1)
            levels.append((keys[low] & ~suffix_mask, ~suffix_mask, child, low))
            low = low[is_internal]
            high = high[is_internal]
            suffix_mask = suffix_mask[is_internal]
            middle = _first_with_bit(keys, low, high, suffix_mask ^ suffix_mask >> 1)
            low = np.c_[low, middle].ravel()
            high = np.c_[middle - 1, high].ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def join(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all key pairs within `max_distance` under the given node pairs.

        Node pairs are traversed depth-first in chunks and pruned once their prefixes differ in
        more than `max_distance` bits. A node paired with itself yields each key pair once.
        """
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if len(left) > PAIR_BATCH_SIZE:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            diff_bits = (
                (self.path[left] ^ self.path[right])
                & self.known[left]
                & self.known[right]
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            left = left[within_distance]
            right = right[within_distance]

            is_left_shallower = self.known[left] <= self.known[right]
            shallower = np.where(is_left_shallower, left, right)
            deeper = np.where(is_left_shallower, right, left)
            child = self.child[shallower]
            is_self_pair = shallower == deeper
            is_match = (child < 0) & ~is_self_pair
            yield self.first[shallower[is_match]], self.first[deeper[is_match]]

            self_child = child[(child >= 0) & is_self_pair]
            is_cross_pair = (child >= 0) & ~is_self_pair
            child = child[is_cross_pair]
            deeper = deeper[is_cross_pair]
            if len(self_child) or len(child):
                next_left = np.concatenate(
                    [self_child, self_child + 1, self_child, child, child + 1]
                )
                stack.append(
                    (
                        next_left,
                        np.concatenate(
                            [self_child, self_child + 1, self_child + 1, deeper, deeper]
                        ),
                    )
                )


def _first_with_bit(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Find the first index with `bit` set in each range using a vectorized binary search.

    Each range must have `bit` clear at `low` and set at `high`.
    """
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_set = keys[middle] & bit != 0
        low = np.where(is_set, low, middle)
        high = np.where(is_set, middle, high)
    return high


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving in place."""
    while ((grandparents := parents[parents[nodes]]) != nodes).any():
        parents[nodes], nodes = grandparents, grandparents
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair, retrying merges that conflict on the same root."""
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, right, left)
