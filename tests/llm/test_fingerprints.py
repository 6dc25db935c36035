"""Test weighted SimHash fingerprints and block tables against a Python reference implementation."""

import random
from collections import Counter
from itertools import zip_longest

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tonelake.llm.fingerprints import (
    count_neighbours,
    fingerprint_documents,
    hamming_similarity,
    near_fingerprints,
)


def fingerprint(text: str | None) -> int:
    words = [
        word.encode()
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ]
    weights_by_hash = Counter()
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        word_hash = xxh64_intdigest(word, 42)
        weights_by_hash[
            xxh64_intdigest(next_word, word_hash) if next_word else word_hash
        ] += min(32, len(word + next_word))
    hashes = np.array(list(weights_by_hash), np.uint64)
    weights = np.array(list(weights_by_hash.values()))
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * weights[hashes >> bit & 1 == 1].sum() > weights.sum()
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_keys(radius: int) -> list[int]:
    rng = random.Random(radius)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        keys.append(rng.choice(keys[:3] if len(keys) % 2 else keys) ^ flip_mask)
    return np.array(keys, np.uint64).view(np.int64).tolist()


def test_fingerprints_match_reference_without_python_udfs(spark):
    fingerprints_df = fingerprint_documents(documents(spark, edge_case_rows()))
    expected = {
        (doc_id, text or ""): fingerprint(text) for doc_id, text in edge_case_rows()
    }
    actual = collect_sorted_tuples(fingerprints_df, "doc_id", "fingerprint")
    assert sort_rows((doc_id, key % 2**64) for doc_id, key in actual) == sort_rows(
        (doc_id, key) for (doc_id, _), key in expected.items()
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


def test_similarity_decreases_as_more_text_changes(spark):
    text = generate_text(1, 1_000)
    rows = [
        (
            unchanged_pct,
            text[: len(text) * unchanged_pct // 100]
            + generate_text(2, 10 * (100 - unchanged_pct)),
        )
        for unchanged_pct in (100, 98, 70, 0)
    ]
    original_fingerprint = F.lit(int(np.uint64(fingerprint(text)).view(np.int64)))
    similarity_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", hamming_similarity(F.col("fingerprint"), original_fingerprint)
    )
    scores = dict(similarity_df.collect())
    assert 1 == scores[100] >= scores[98] > scores[70] > scores[0] > 0.3


@pytest.mark.parametrize(
    ("radius", "key_blocks", "chunk_size"),
    [(3, 2, 1_024), (3, 1, 5), (5, 2, 20), (1, 3, 9)],
)
def test_each_neighbour_is_found_exactly_once(spark, radius, key_blocks, chunk_size):
    key_counts = Counter(clustered_keys(radius))
    df = spark.createDataFrame(
        [(key,) for key in [*key_counts.elements(), None]], "fingerprint long"
    )
    neighbours_df = near_fingerprints(df, radius, key_blocks, chunk_size).select(
        "fingerprint", F.inline("near")
    )
    expected = [
        (a, b, key_counts[b])
        for a in key_counts
        for b in key_counts
        if 0 < distance(a, b) <= radius
    ]
    assert sort_rows(map(tuple, neighbours_df.collect())) == sort_rows(expected)


@pytest.mark.parametrize("radius", [0, 3])
def test_neighbour_counts_include_duplicates(spark, radius):
    keys = clustered_keys(radius)
    counts_df = count_neighbours(
        spark.createDataFrame(list(zip(keys)), "fingerprint long"), radius
    )
    assert dict(counts_df.collect()) == {
        a: sum(distance(a, b) <= radius for b in keys) - 1 for a in keys
    }


def test_handles_empty_input(spark):
    assert count_neighbours(fingerprint_documents(documents(spark, []))).isEmpty()
