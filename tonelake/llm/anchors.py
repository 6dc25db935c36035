"""Select the sparse set of suffixes that must be sorted to find every repeated window in a text.

A window's anchor is its minimizer: the position with the smallest hash among those that leave room
for a core of one third of the window length. The anchor depends only on the window's bytes, so
identical windows have identical cores at the same offset. Consecutive windows usually share an
anchor and are grouped into a block.
"""

from typing import NamedTuple

import numpy as np

MIN_WINDOW = 24
# A sort key packs the position within a chunk into the low 16 bits and the hash into the high 16.
_CHUNK_SIZE = 1 << 15
MAX_WINDOW = _CHUNK_SIZE


class Blocks(NamedTuple):
    """Runs of windows that share an `anchor`, with start offsets from `first` to `last`.

    In periodic text, consecutive repeats of a block are omitted. `through` is the start offset of
    the last window in the final repeat, and equals `last` if the block does not repeat.
    """

    first: np.ndarray
    anchor: np.ndarray
    last: np.ndarray
    through: np.ndarray


def core_length(window_size: int) -> int:
    """Return the number of bytes, starting at the anchor, shared by every window in a block."""
    return window_size // 3


def find_blocks(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, Blocks]:
    """Find the blocks in concatenated texts; return each block's text index and the blocks."""
    anchors = _find_anchors(data, window_size)
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : max(1, len(anchors))] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_indices]
    first = boundaries[:-1][in_bounds]
    last = boundaries[1:][in_bounds] - 1
    text_indices = text_indices[in_bounds]

    run_starts = np.flatnonzero(
        ~_repeated_block_mask(data, first, anchors[first], last, window_size)
    )
    through = np.maximum.reduceat(last, run_starts)
    return text_indices[run_starts], Blocks(
        first[run_starts], anchors[first[run_starts]], last[run_starts], through
    )


def _find_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of each sliding window, breaking hash ties by leftmost position."""
    n_candidates = window_size - core_length(window_size) + 1
    anchors = np.empty(max(0, len(data) - window_size + 1), np.int32)
    positions = np.arange(_CHUNK_SIZE + n_candidates, dtype=np.uint32)
    for start in range(0, len(anchors), _CHUNK_SIZE):
        count = min(_CHUNK_SIZE, len(anchors) - start) + n_candidates - 1
        hashes = np.ndarray(count + 4, "<u4", data, start, strides=(1,)) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
        keys = (hashes[:-4] * np.uint32(0x85EBCA6B) + hashes[4:]) * np.uint32(
            0xC2B2AE35
        )
        keys = keys & np.uint32(0xFFFF0000) | positions[:count]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        anchors[start : start + _CHUNK_SIZE] = (keys & 0xFFFF) + start
    return anchors


def _repeated_block_mask(
    data: np.ndarray,
    first: np.ndarray,
    anchor: np.ndarray,
    last: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Flag blocks with the same size, anchor offset and bytes as the block directly before them."""
    sizes = last - first + 1
    is_repeat = np.zeros(len(first) + 1, bool)
    is_shifted = (np.diff(first) == sizes[1:]) & (np.diff(anchor) == sizes[1:])
    is_repeat[1:-1] = is_shifted & (np.diff(sizes) == 0)
    for run_start, run_end in np.flatnonzero(np.diff(is_repeat)).reshape(-1, 2):
        period = sizes[run_start]
        run_bytes = data[first[run_start] : last[run_end] + window_size]
        mismatches = np.flatnonzero(run_bytes[:-period] != run_bytes[period:])
        starts = first[run_start:run_end] - first[run_start]
        next_mismatch = np.append(mismatches, len(run_bytes))[
            np.searchsorted(mismatches, starts)
        ]
        is_repeat[run_start + 1 : run_end + 1] = (
            next_mismatch >= starts + period + window_size - 1
        )
    return is_repeat[:-1]
