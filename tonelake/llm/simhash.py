"""Near-duplicate removal using SimHash.

Documents are connected when their fingerprints are within a small Hamming distance. Fingerprints
are deduplicated before the trie join, so any number of exact duplicates contributes a single key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tonelake.llm import batches
from tonelake.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    pack_documents,
    exclude_documents,
)
from tonelake.llm.hamming_trie import spanning_edges
from tonelake.operators.components import component_roots
from tonelake.operators.joins import skew_safe_join
from tonelake.storage.scratch import stage

HASH_SEED = 42
_LANE_MASK = np.uint64(0x0000_0001_0000_0001)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_keys: int = 20_000,
) -> DataFrame:
    """Return each row's document key, 64-bit `fingerprint` and `component_id`.

    Edges join fingerprints within Hamming distance `max_distance`. For each connected component,
    `component_id` is the minimum `doc_id` (null if all ids are null) and `group` is the minimum
    fingerprint. Null, empty and blank texts have fingerprint 0 and so share a component. Duplicate
    rows are preserved and other columns are ignored. Texts are never truncated, a tied majority
    vote sets its bit to 0, and empty input produces empty output.
    `max_cell_keys` is the size threshold for splitting a skewed trie cell across more tasks.
    """
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = batches.apply_text_udf(
        docs.sparkSession, fingerprint_fn, F.col("text"), "bigint", 1 << 19
    )
    fingerprinted = stage(
        docs.select(*doc_key_columns(), fingerprint.alias("fingerprint"))
    )
    keys = stage(fingerprinted.select(F.col("fingerprint").alias("key")).distinct())
    roots = component_roots(stage(spanning_edges(keys, max_distance, max_cell_keys)))

    with_roots = skew_safe_join(
        fingerprinted, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    members = stage(
        with_roots.select(
            *fingerprinted.columns, F.coalesce("root", "fingerprint").alias("group")
        )
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_safe_join(members, component_ids, ["group"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the lowest `doc_id` is kept, with nulls last and ties broken by text hash. Among
    rows with the same id and text, the choice is arbitrary.
    """
    members = near_duplicate_groups(docs, shingle_words, max_distance).drop(
        "component_id"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_unnamed"), *DOC_KEY)
    key_counts = members.groupBy("group", *DOC_KEY).count()
    survivors = members.groupBy("group").agg(F.min(sort_key).alias("winner"))
    flagged = skew_safe_join(key_counts, survivors, ["group"]).withColumn(
        "stays", sort_key == F.col("winner")
    )
    affected_keys = stage(
        flagged.filter("not stays or count > 1").select(*DOC_KEY, "stays")
    )

    unaffected = exclude_documents(docs, affected_keys)
    duplicate_keys = affected_keys.filter("stays").select(*DOC_KEY)
    if duplicate_keys.isEmpty():
        return unaffected
    deduplicated = skew_safe_join(
        pack_documents(docs), duplicate_keys, DOC_KEY, "semi"
    ).dropDuplicates(DOC_KEY)
    return unaffected.union(deduplicated.select("row.*"))


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are split on ASCII whitespace and only A-Z are lowercased. A shingle is `shingle_words`
    words joined by spaces, or all words of a shorter text. Repeated shingles count each time.
    """
    data, text_offsets = batches.to_byte_buffer(texts)
    is_word = ~batches.is_in(data, batches.WHITESPACE)
    starts, ends, word_offsets = batches.find_runs(is_word, text_offsets)
    packed_offsets = batches.lengths_to_offsets(ends - starts)
    normalized = (
        np.insert(data[is_word], packed_offsets[1:], ord(" ")).tobytes().lower()
    )
    byte_offsets = packed_offsets + np.arange(len(packed_offsets))

    n_words = np.diff(word_offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    shingle_offsets = batches.lengths_to_offsets(n_shingles)
    start_word = np.arange(shingle_offsets[-1]) + np.repeat(
        word_offsets[:-1] - shingle_offsets[:-1], n_shingles
    )
    end_word = start_word + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    spans = zip(
        byte_offsets[start_word].tolist(), (byte_offsets[end_word] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[a:b], HASH_SEED) for a, b in spans], np.uint64
    )

    result = np.zeros(len(texts), np.uint64)
    has_shingles = n_shingles > 0
    if has_shingles.any():
        result[has_shingles] = _bitwise_majority(
            hashes, shingle_offsets[:-1][has_shingles], n_shingles[has_shingles]
        )
    return pa.array(result.view(np.int64))


def _bitwise_majority(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the bitwise majority per run of hashes. Each sum counts two bits, in 32-bit lanes."""
    result = np.zeros(len(starts), np.uint64)
    for bit in range(32):
        bit_counts = (
            np.add.reduceat(hashes >> bit & _LANE_MASK, starts)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        result |= (bit_counts > counts[:, None] // 2).astype(np.uint32).view(
            np.uint64
        ).ravel() << bit
    return result
