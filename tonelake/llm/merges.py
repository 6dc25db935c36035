"""Apply BPE merges in rank order using a segment tree.

The leaves of a word's tree hold the ranks of its adjacent pairs, and the root holds the leftmost
pair with the lowest rank. A merge updates three leaves, so an `n`-byte word takes O(n log n) time
at any length. Trees for short words are stored as rows of an array and updated in vectorized steps.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tonelake.llm.batches import lengths_to_offsets

# Sentinel for padding and for positions emptied by a merge. It matches no merge rule.
GAP = -1
# Leaf counts for length bucketing: a word uses the smallest size greater than its token count.
TREE_SIZES = (4, 8, 16, 32, 64)
LEAF_BATCH_SIZE = 1 << 16

_NO_MERGE = 1 << 62
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class MergeRules:
    """Ranked BPE rules, each merging two adjacent token ids into one."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self._ranks = {
            _pack_pair(a, b): rank << _POSITION_BITS
            for rank, (a, b, _) in enumerate(rules)
        }
        self._pairs = pd.Index(list(self._ranks), np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), _NO_MERGE])
        self._merged = np.array([merged for _, _, merged in rules])

    def apply(self, ids: list[int]) -> list[int]:
        """Repeatedly merge a word's leftmost lowest-rank pair of ids until no rule matches."""
        if (size := len(ids)) < 2:
            return ids
        ids, prev_links, next_links = (
            [*ids, GAP],
            list(range(-1, size)),
            list(range(1, size + 2)),
        )

        def encode_leaf(pos: int) -> int:
            """Pack the rank and position of the pair starting at `pos` into one integer."""
            return (
                self._ranks.get(_pack_pair(ids[pos], ids[next_links[pos]]), _NO_MERGE)
                | pos
            )

        tree = [0] * size + list(map(encode_leaf, range(size)))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while (best := tree[1]) < _NO_MERGE:
            pos = best & _POSITION_MASK
            prev_pos = prev_links[pos]
            removed_pos = next_links[pos]
            ids[pos], ids[removed_pos] = self._merged.item(best >> _POSITION_BITS), GAP
            next_links[pos], prev_links[next_links[removed_pos]] = (
                next_links[removed_pos],
                pos,
            )
            _update_tree(tree, size + removed_pos, _NO_MERGE)
            _update_tree(tree, size + pos, encode_leaf(pos))
            if prev_pos >= 0:
                _update_tree(tree, size + prev_pos, encode_leaf(prev_pos))
        return [token for token in ids if token != GAP]

    def apply_all(self, ids: np.ndarray, word_offsets: np.ndarray) -> pa.ListArray:
        """Apply merges to a batch of words, given as flat `ids` delimited by `word_offsets`."""
        ids = ids.astype(np.int32)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        for size in TREE_SIZES:
            bucket = np.flatnonzero((size // 2 <= lengths) & (lengths < size))
            offsets = np.arange(-1, size)
            batch_size = LEAF_BATCH_SIZE // size
            for batch_start in range(0, len(bucket), batch_size):
                batch = bucket[batch_start : batch_start + batch_size, None]
                is_token = (offsets >= 0) & (offsets < lengths[batch])
                positions = (starts[batch] + offsets)[is_token]
                padded = np.full(is_token.shape, GAP)
                padded[is_token] = ids[positions]
                self._apply_in_step(padded)
                ids[positions] = padded[is_token]
        for word_index in np.flatnonzero(lengths >= TREE_SIZES[-1]):
            long_word = ids[word_offsets[word_index] : word_offsets[word_index + 1]]
            merged = self.apply(long_word.tolist())
            long_word[: len(merged)], long_word[len(merged) :] = merged, GAP
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids != GAP)[word_offsets], ids[ids != GAP]
        )

    def _apply_in_step(self, ids: np.ndarray) -> None:
        """Apply merges in place to one word per row. Each row must start and end with `GAP`."""
        rows, size = np.arange(len(ids)), ids.shape[1] - 1
        prev_links = np.tile(np.arange(-1, size), (len(ids), 1))
        next_links = prev_links + 2

        trees = np.empty((len(ids), 2 * size), np.int64)
        trees[:, size:] = self._rank_all(ids[:, :-1], ids[:, 1:]) | np.arange(size)
        for node in range(size - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        while len(rows := rows[trees[rows, 1] < _NO_MERGE]):
            best = trees[rows, 1]
            pos = best & _POSITION_MASK
            merged = self._merged[best >> _POSITION_BITS]
            prev_pos = prev_links[rows, pos]
            removed_pos = next_links[rows, pos]
            next_pos = next_links[rows, removed_pos]
            ids[rows, pos], ids[rows, removed_pos] = merged, GAP
            next_links[rows, pos], prev_links[rows, next_pos] = next_pos, pos
            for leaf, rank in (
                (removed_pos, _NO_MERGE),
                (pos, self._rank_all(merged, ids[rows, next_pos])),
                (prev_pos, self._rank_all(ids[rows, prev_pos], merged)),
            ):
                _update_trees(trees, rows, size + leaf, rank | leaf)

    def _rank_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rule_indices = self._pairs.get_indexer(_pack_pair(left, right).ravel())
        return self._pair_ranks[rule_indices].reshape(left.shape)


def _pack_pair(left, right):
    """Pack two token ids into one integer key, element-wise for arrays."""
    return (left << 32) + right


def _update_tree(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while tree[node] != value:
        tree[node] = value
        if node == 1:
            return
        if (sibling := tree[node ^ 1]) < value:
            value = sibling
        node >>= 1


def _update_trees(
    trees: np.ndarray, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray
) -> None:
    """Set one leaf per selected tree and propagate minima upward. Trees must have equal depth."""
    flat = trees.ravel()
    row_offsets = rows * trees.shape[1]
    flat[row_offsets + nodes] = values
    while nodes[0] > 1:
        nodes, values = nodes >> 1, np.minimum(values, flat[row_offsets + (nodes ^ 1)])
        flat[row_offsets + nodes] = values
