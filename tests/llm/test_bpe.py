"""Test BPE against the tokenizers library and a naive linear-scan merge."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    load_test_rows,
    collect_sorted_tuples,
)
from tonelake.llm.batches import lengths_to_offsets
from tonelake.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tonelake.llm.corpus import read_tokenizer
from tonelake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tonelake.llm.merges import LEAF_BATCH_SIZE, TREE_SIZES, MergeRules

PIECES = [
    *" \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000éß'1.!*a",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(PIECES), st.text(max_size=2)), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(read_tokenizer(spark, BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library(spark) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(spark, BYTE_TOKENIZER))


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.permutations([(a, b) for a in range(5) for b in range(5)]),
)
def test_merges_leftmost_lowest_rank_pair_first(ids, pairs):
    rules = [(left, right, rank % 6) for rank, (left, right) in enumerate(pairs[:12])]
    actual = MergeRules(rules).apply(ids)
    while candidates := [
        (pairs.index(pair), pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in pairs[:12]
    ]:
        rank, pos = min(candidates)
        ids = [*ids[:pos], rank % 6, *ids[pos + 2 :]]
    assert actual == ids


@pytest.mark.parametrize("seed", range(5))
def test_batch_merge_matches_per_word_merge_for_all_lengths(seed):
    rng = np.random.default_rng(seed)
    pairs = rng.permutation([(a, b) for a in range(5) for b in range(5)]).tolist()
    merges = MergeRules([(*pair, rank % 6) for rank, pair in enumerate(pairs[:14])])
    lengths = [*range(TREE_SIZES[-1] + 3)] * 5 + [20] * (LEAF_BATCH_SIZE // 20)
    offsets = lengths_to_offsets(rng.permutation(lengths))
    ids = rng.integers(0, 3, offsets[-1])
    expected = [merges.apply(word.tolist()) for word in np.split(ids, offsets[1:-1])]
    assert merges.apply_all(ids, offsets).to_pylist() == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_tokenizers_library(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(50_200, 50_300))))
def test_decode_matches_tokenizers_library(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_round_trip_job_matches_tokenizers_library(spark, test_data, library):
    expected = []
    for doc_id, text in load_test_rows(
        test_data, "documents", "doc_id", "text", scale="sf0.001"
    ):
        ids = library.encode(text).ids
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        bpe_round_trip(spark, str(test_data / "sf0.001"))
    ) == sort_rows(expected)


def test_round_trips_edge_case_rows_and_very_long_word(spark, codec, library):
    rows = [*edge_case_rows(), (1, "ab" * 30_000 + "a" * 30_001)]
    encoded_df = encode_documents(documents(spark, rows), codec).cache()
    expected = [(doc_id, library.encode(text or "").ids) for doc_id, text in rows]
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, ids, True, len(ids)) for doc_id, ids in expected
    )
    assert collect_sorted_tuples(decode_documents(encoded_df, codec)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    encoded_df.unpersist()


def test_handles_null_or_invalid_token_ids_and_empty_input(spark, codec):
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 64])], "doc_id long, token_ids array<int>"
    )
    assert collect_sorted_tuples(decode_documents(invalid_df, codec)) == [
        (1, ""),
        (2, "a"),
    ]
    assert encode_documents(documents(spark, []), codec).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(read_tokenizer(spark, WORD_TOKENIZER))
