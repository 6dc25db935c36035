"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    load_test_rows,
    collect_sorted_tuples,
)
from tests.support import physical_plan
from tonelake.llm.corpus import doc_key_columns, exclude_documents
from tonelake.llm.hamming_trie import spanning_edges
from tonelake.llm.jobs import simhash_components
from tonelake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tonelake.session import session_settings


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(1, len(words) - 2))
        if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(keys, edges) -> dict:
    components = {key: {key} for key in keys}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def near_duplicate_components(keys, max_distance: int) -> dict:
    pairs = combinations(set(keys), 2)
    return classes(
        keys,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_components([key for _, key in fingerprints], 3)
    rows_with_id = [(doc_id, key) for doc_id, key in fingerprints if doc_id is not None]
    return sort_rows(
        (
            doc_id,
            key,
            min(
                (n for n, other_key in rows_with_id if other_key in components[key]),
                default=None,
            ),
        )
        for doc_id, key in fingerprints
    )


def test_job_matches_brute_force(spark, test_data):
    expected = expected_groups(load_test_rows(test_data, "documents", "doc_id", "text"))
    actual = collect_sorted_tuples(simhash_components(spark, str(test_data / "sf0.01")))
    assert actual == sort_rows(
        (doc_id, f"{key:016x}", component_id) for doc_id, key, component_id in expected
    )


def test_edge_cases_match_brute_force(spark):
    rows = [*edge_case_rows(), (1, "two words"), (2, "TWO\nWORDS"), (3, "a tie of two")]
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_rows(
        (n, key % 2**64, component_id) for n, key, component_id in actual
    ) == expected_groups(rows)


@pytest.mark.parametrize(
    ("distance", "cell_keys"), [(3, 10_000), (3, 4), (1, 8), (6, 40)]
)
def test_connected_components_match_brute_force_for_any_trie_partitioning(
    spark, distance, cell_keys
):
    rng = random.Random(distance)
    keys = [rng.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        keys.append(rng.choice(keys[-300:] if len(keys) % 2 else keys[:1]) ^ flip_mask)
    keys = np.unique(np.array(keys, np.uint64)).view(np.int64).tolist()
    edges_df = spanning_edges(
        spark.createDataFrame(pa.table({"key": keys})), distance, cell_keys
    )
    assert classes(keys, edges_df.collect()) == near_duplicate_components(
        keys, distance
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    keys = [sum(1 << bit for bit in bits) for bits in combinations(range(0, 60, 2), 2)]
    edges_df = spanning_edges(spark.createDataFrame(pa.table({"key": keys})), 3, 10_000)
    assert edges_df.count() < 4 * len(keys)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 4_000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (5, text + " end"),
        (None, text),
        (9, other_text),
        (9, other_text),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, [*rows, (None, generate_text(3, 50))])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "row") == [
        (3, "row"),
        (5, "row"),
        (9, "row"),
        (None, "row"),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_excludes_same_rows_with_and_without_broadcast_join(spark, broadcast_rows):
    docs_df = documents(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)])
    excluded_keys_df = docs_df.filter("text = 'a'").select(*doc_key_columns())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = exclude_documents(docs_df, excluded_keys_df, broadcast_rows)
        assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
            (1, "b"),
            (None, None),
        ]
        assert ("Broadcast" in physical_plan(filtered_df)) == (broadcast_rows > 0)
