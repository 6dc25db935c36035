"""Tests for repeated substring removal against a brute-force sliding-window count."""

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    load_test_rows,
    collect_sorted_tuples,
)
from tonelake.llm import repeats, sorted_runs
from tonelake.llm.anchors import find_blocks
from tonelake.llm.jobs import repeated_strings
from tonelake.llm.repeats import remove_repeats
from tonelake.llm.sorted_runs import front_encode, merge_runs

RUNS = st.lists(
    st.lists(st.text("ab\0", max_size=7).map(str.encode), max_size=9), max_size=7
)


def brute_force_remove_repeats(rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(text[pos : pos + window]) for pos in range(len(text) - window + 1)]
        for text in texts
    ]
    hash_counts = Counter(h for doc_hashes in hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes):
        repeat_mask = np.zeros(len(text), bool)
        for pos in (pos for pos, h in enumerate(doc_hashes) if hash_counts[h] > 1):
            repeat_mask[pos : pos + window] = True
        bounds = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (doc_id, len(text), list(zip(bounds[::2], bounds[1::2])), deduped)
        )
    return sort_rows(results)


def assert_equals_brute_force(spark, rows, window: int = 200, **options):
    result = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == brute_force_remove_repeats(rows, window)


@given(RUNS)
def test_loser_tree_merge_returns_sorted_strings_and_common_prefix_lengths(runs):
    merged = list(
        merge_runs(
            [front_encode((string, string) for string in sorted(run)) for run in runs]
        )
    )
    expected = sorted(string for run in runs for string in run)
    assert (
        [string for _, string, _ in merged]
        == [payload[0] for *_, payload in merged]
        == expected
    )
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *expected])
    ]
    assert [prefix_length for prefix_length, *_ in merged] == prefix_lengths


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    strings = [b"x" * 500 + b"%04d" % number for number in range(400)]
    runs = [iter(list(front_encode(zip(strings[run::8])))) for run in range(8)]
    compared_lengths = []
    original_common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left, right, known_length):
        compared_lengths.append(len(left) - known_length)
        return original_common_prefix(left, right, known_length)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert [string for _, string, _ in merge_runs(runs)] == strings
    assert sum(length > 4 for length in compared_lengths) == 7


def test_job_matches_brute_force(spark, test_data):
    expected = brute_force_remove_repeats(
        load_test_rows(test_data, "documents", "doc_id", "text"), 200
    )
    assert collect_sorted_tuples(
        repeated_strings(spark, str(test_data / "sf0.01"))
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    )


def test_edge_cases_periodic_texts_and_repeats_at_threshold(spark):
    texts = [
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "de" * 101,
        "fg" * 100 + "f",
        "é" * 40_000,
    ]
    texts += [
        generate_text(1, 9) * 30,
        generate_text(2, 30) * 2,
        generate_text(3, 20) + "h" * 300 + generate_text(4, 20),
        "a" * 150,
    ]
    for length in range(196, 206):
        passage = (
            generate_text(length, 90, "bb").encode()[:length].decode(errors="ignore")
        )
        texts += [
            f"{generate_text(5, 9)}<{passage}>{generate_text(6, 9)}",
            f"[{passage}]",
            passage[:150],
            passage[150:],
        ]
    assert_equals_brute_force(spark, [*edge_case_rows(), *enumerate(texts)])


@pytest.mark.parametrize("window", [24, 61])
def test_concatenated_fragments_match_brute_force_with_small_runs(spark, window):
    rng = random.Random(window)
    source = "".join(
        rng.choice(["a", "b", "c", "ab" * 9, "a" * 20, "é"]) for _ in range(1_500)
    )
    offsets = (rng.randrange(len(source)) for _ in range(10**6))
    fragments = (source[pos : pos + rng.randrange(2 * window)] for pos in offsets)
    rows = [
        (n, "".join(next(fragments) for _ in range(rng.randrange(6))))
        for n in range(150)
    ]
    assert_equals_brute_force(spark, rows, window, run_entries=40, max_samples=300)


def test_skew_from_shared_line_is_split_across_partitions_with_exact_results(
    spark, monkeypatch
):
    routings, original_route = [], repeats._route
    monkeypatch.setattr(
        repeats,
        "_route",
        lambda *args: routings.append(original_route(*args)) or routings[0],
    )
    shared_line = generate_text(0, 60)[:193]
    rows = [
        (n, generate_text(n, 30) + shared_line + generate_text(-n - 999, 30, "bb"))
        for n in range(1, 400)
    ]
    assert_equals_brute_force(spark, rows, run_entries=500)
    assert routings[0].crowded and len(routings[0].splitters) > 10


def test_merge_deduplicates_across_runs(spark):
    text = generate_text(1, 150)
    rows = [*enumerate([text] * 60), (60, text[:230] + "!"), (61, text[300:499])]
    assert_equals_brute_force(spark, rows, run_entries=3)


def test_long_periodic_text_produces_few_blocks():
    data = np.frombuffer(b"abc" * 300_000, np.uint8)
    assert len(find_blocks(data, np.array([0, len(data)]), 200)[0]) <= 3


def test_empty_input_and_input_without_repeats(spark):
    assert_equals_brute_force(spark, [])
    assert_equals_brute_force(
        spark, [(1, None), (2, "short"), (3, generate_text(1, 99))]
    )
