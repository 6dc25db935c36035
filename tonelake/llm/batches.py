"""Process text inside Spark tasks as size-bounded Arrow and NumPy arrays.

Operators receive text in slices of a few megabytes, so a task's memory usage depends on the longest
document rather than on the partition size or the session's Arrow batch size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonelake.llm.corpus import sanitize_text
from tonelake.shipping import ship_library

SLICE_BYTES = 2 << 20


def byte_set(members: bytes | Iterable[int]) -> bytes:
    """Build a 256-entry lookup table for `is_in` from the given byte values."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


WHITESPACE = byte_set(b" \t\n\v\f\r")
_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
_LETTER_BYTES = byte_set(_LETTERS)
_WORD_BYTES = byte_set([*_LETTERS, *b"0123456789"])


def is_in(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_set`."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its `len(texts) + 1` offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert element lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to `lists.flatten()`."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(list_offsets(lists)[group_offsets], lists.flatten())


def lookup_row_indices(table: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's row index in a larger table, or -1. Neither may contain duplicates."""
    key_indices = pc.index_in(table, value_set=keys)
    row_indices = np.full(len(keys), -1)
    row_indices[key_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        key_indices.is_valid()
    ).to_numpy()
    return row_indices


def find_runs(
    is_member: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts and ends of maximal runs of member bytes, and each text's first run index."""
    continues_run = np.zeros(len(is_member) + 1, bool)
    continues_run[1:-1] = is_member[1:] & is_member[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_member & ~continues_run[:-1])
    ends = np.flatnonzero(is_member & ~continues_run[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def split_runs(texts: pa.Array, lookup_table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return all maximal runs of a `byte_set` as strings, with offsets that group them by text."""
    data, offsets = to_byte_buffer(texts)
    is_member = is_in(data, lookup_table)
    starts, ends, run_offsets = find_runs(is_member, offsets)
    return (
        from_byte_buffer(data[is_member], lengths_to_offsets(ends - starts)),
        run_offsets,
    )


def split_lowercase_words(
    texts: pa.Array, with_digits: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words, returned in the same format as `split_runs`.

    A word is a run of Unicode letters and marks, plus digits if `with_digits` is set.
    """
    separator_pattern = (
        r"[^\x00-\x7f\pL\pM\pN]+" if with_digits else r"[^\x00-\x7f\pL\pM]+"
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return split_runs(normalized, _WORD_BYTES if with_digits else _LETTER_BYTES)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `slice_bytes`; a longer text gets its own slice."""
    offsets, start = to_byte_buffer(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as a scalar Arrow UDF, treating nulls as empty strings.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_per_batch(batches):
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of columns in schema order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_release_memory_per_batch(batches)):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def _release_memory_per_batch(batches: Iterator) -> Iterator:
    """Release unused Arrow memory after each batch so reused workers do not stay at peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying `slice_by_bytes` to their `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], slice_bytes):
            yield batch[row_slice]


class PieceCache:
    """A size-bounded cache for an expensive function of short strings, such as words.

    When full, it evicts the newer half of its entries, because frequent strings tend to appear
    early in natural text.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the value for each piece, computing only the cache misses."""
        encoded = pieces.dictionary_encode()
        distinct_keys = encoded.dictionary
        cache_indices = lookup_row_indices(self._keys, distinct_keys)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = distinct_keys.take(misses)
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        results = self._values.take(cache_indices).take(encoded.indices)
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            older_half = slice(len(self._keys) // 2)
            self._keys, self._values = self._keys[older_half], self._values[older_half]
        return results
