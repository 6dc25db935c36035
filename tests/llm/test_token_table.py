"""Tests for the token table's token IDs, row order and Parquet layout."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    load_test_rows,
    collect_sorted_tuples,
)
from tests.llm.test_bpe import TEXTS
from tonelake.llm.corpus import read_tokenizer
from tonelake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, stored_token_ids
from tonelake.llm.token_table import Layout, TextEncoder, TokenTable


@pytest.fixture(scope="module")
def encoder(spark) -> TextEncoder:
    return TextEncoder(read_tokenizer(spark, WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def library(encoder) -> Tokenizer:
    return Tokenizer.from_str(encoder.definition)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TEXTS | st.text("Σa \u0301\x0b\x1f", max_size=6), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_plain_words_skip_normalizer_and_produce_same_ids(encoder, library):
    chars = [chr(code) for code in range(33, 256)]
    words = [f"{a}{b}{suffix}" for a in chars for b in chars for suffix in ("", "s.")]
    assert encoder._spelling
    assert encoder.encode(pa.array(words)).to_pylist() == [
        library.encode(w).ids for w in words
    ]


def test_added_token_is_matched_inside_plain_word(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.add_tokens(["kika"])
    actual = TextEncoder(tokenizer.to_str(), by_word=True).encode(
        pa.array(["Tokikami."])
    )
    assert actual.to_pylist() == [tokenizer.encode("Tokikami.").ids]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    definition = read_tokenizer(spark, BYTE_TOKENIZER)
    assert TextEncoder(definition).encode(pa.array(["a  b"])).to_pylist() == [
        [64, 220, 275]
    ]
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(definition, by_word=True)


def test_job_matches_reference_tokenizer(spark, test_data, library):
    expected, start = [], 0
    for doc_id, text in sorted(
        load_test_rows(test_data, "documents", "doc_id", "text", scale="sf0.001")
    ):
        ids = [*library.encode(text).ids, 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_sorted_tuples(
        stored_token_ids(spark, str(test_data / "sf0.001"))
    ) == sort_rows(expected)


def test_edge_cases_are_written_in_order_with_contiguous_offsets(
    spark, tmp_path, encoder, library
):
    table = TokenTable(spark, str(tmp_path / "the tokens"))
    table.write(documents(spark, edge_case_rows()), encoder, end_id=7)
    stored_rows = table.read().orderBy("start").collect()
    expected = [
        (n, [*library.encode(text or "").ids, 7]) for n, text in edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.token_ids) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    files = sorted(tmp_path.glob("*/documents/*.parquet"))
    doc_ids = [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()]
    assert (
        doc_ids
        == [row.doc_id for row in stored_rows]
        == [None] * 3 + sorted(doc_ids[3:])
    )


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_pushdown_and_range_reads(
    spark, tmp_path, encoder, library, encoding, name
):
    rows = [(n, generate_text(n, 60)) for n in range(1_200)]
    table = TokenTable(spark, str(tmp_path))
    table.write(
        documents(spark, rows),
        encoder,
        1,
        Layout(encoding, row_group_bytes=8_000, page_rows=10),
    )
    metadata = pq.read_metadata(min(tmp_path.glob("documents/*.parquet")))
    columns = {
        c.path_in_schema: c
        for c in map(metadata.row_group(0).column, range(metadata.num_columns))
    }
    assert metadata.num_row_groups > 1
    assert name in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )

    lookup_df = table.read().filter("doc_id = 77").select("n_tokens")
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan
    all_tokens = [token for _, text in rows for token in [*library.encode(text).ids, 1]]
    for start, end in [
        (5, 9),
        (20_000, 70_000),
        (len(all_tokens) - 3, 10**12),
        (10**11, 10**12),
    ]:
        chunks = table.read_tokens(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.token_ids] == all_tokens[
            start:end
        ]


def test_empty_input(spark, tmp_path, encoder):
    table = TokenTable(spark, str(tmp_path))
    table.write(documents(spark, []), encoder, 1)
    assert table.read().isEmpty()
