"""Tests for the array helpers shared by the operators."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tonelake.llm import batches

TEXTS = st.lists(st.text("ab É1-—😀", max_size=12), min_size=1, max_size=8)


@given(TEXTS)
def test_words_do_not_cross_text_boundaries(texts):
    words, offsets = batches.split_lowercase_words(
        pa.array(["skipped", *texts])[1:], with_digits=True
    )
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [re.findall("[abé1]+", text.lower()) for text in texts]


@given(TEXTS, st.integers(1, 30))
def test_slices_cover_all_texts_within_byte_limit(texts, max_bytes):
    chunks = [
        texts[row_slice]
        for row_slice in batches.slice_by_bytes(pa.array(texts), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


@given(st.lists(TEXTS, max_size=6), st.integers(0, 200))
def test_cache_returns_correct_results_when_full(calls, max_bytes):
    cache = batches.PieceCache(pc.utf8_length, max_bytes)
    for pieces in calls:
        assert cache(pa.array(pieces)).to_pylist() == list(map(len, pieces))
