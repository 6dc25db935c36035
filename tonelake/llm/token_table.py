"""Store token ids in a Parquet table that supports random access during training.

`documents/` has one row per document, sorted by ascending `doc_id` within and across files, with
the token ids in a list column. Small row groups and pages, with min/max statistics in the page
index, let readers fetch selected documents, a token range or only the metadata columns. `parts/`
has one row per file with its global token offset. It is written last and marks the table complete.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonelake.llm import batches
from tonelake.llm.corpus import DOC_KEY, doc_key_columns, sanitize_text
from tonelake.session import task_count
from tonelake.shipping import ship_library

_NOT_WHITESPACE = bytes(not is_space for is_space in batches.WHITESPACE)
_PROBE_TEXT = " It's  two\twords,\r\n\nor 12\x0bof\x0cthem. "
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,:;!?"
_PLAIN_WORD = re.compile(f"([{_LATIN}]+)([{_PUNCTUATION}]?)")


@dataclass(frozen=True)
class TextEncoder:
    """Encode texts with a `tokenizers` definition, without special tokens, truncation or padding.

    Use `by_word` for tokenizers that discard whitespace. Each distinct word is then tokenized once
    and cached, and a text is encoded by concatenating the token ids of its words.
    """

    definition: str
    by_word: bool = False

    def __post_init__(self):
        if self.by_word:
            full_text, *words = self._load().encode_batch_fast(
                [_PROBE_TEXT, *_PROBE_TEXT.split()], False, False
            )
            if full_text.ids != [token for word in words for token in word.ids]:
                raise ValueError(
                    "this tokenizer keeps white space, so it cannot work word by word"
                )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self.by_word:
            return self._encode_each(texts)
        words, word_offsets = batches.split_runs(texts, _NOT_WHITESPACE)
        return batches.concat_lists(self._cache(words), word_offsets)

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "by_word": self.by_word}

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    _tokenizer = cached_property(_load)

    @cached_property
    def _cache(self) -> batches.PieceCache:
        return batches.PieceCache(self._encode_each)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids = []
        punct_ids = {punct: encode(punct).ids for punct in ("", *_PUNCTUATION)}
        for text in texts.to_numpy(zero_copy_only=False):
            if char_map and (match := _PLAIN_WORD.fullmatch(text)):
                tokens = tokenize(match[1].translate(char_map))
                ids.append([token.id for token in tokens] + punct_ids[match[2]])
            else:
                ids.append(encode(text).ids)
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map Latin letters to their normalized forms, so plain words can go straight to the model.

        Normalization and pre-tokenization cost far more than the model. The map is empty if they do
        more to a plain word than translate its letters and split off trailing punctuation, or if an
        added token could match it.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        matches_word = re.compile(f"[{_LATIN}{_PUNCTUATION}]+").fullmatch
        if (
            not self.by_word
            or pre_tokenizer is None
            or any(map(matches_word, added_tokens))
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letters = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
        is_equivalent = all(
            pre_tokenize(word + punct)
            == [word.translate(char_map), *pre_tokenize(punct)]
            for word in (letters, letters[::-1])
            for punct in ("", *_PUNCTUATION)
        )
        return char_map if is_equivalent else {}


@dataclass(frozen=True)
class Layout:
    """Parquet layout settings. `encoding` applies to token ids; metadata is delta-encoded."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1_000
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Parquet writer."""
        uses_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": uses_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "10",
        }


@dataclass(frozen=True)
class TokenTable:
    """A tokenized corpus stored in a directory."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        layout: Layout = Layout(),
    ):
        """Tokenize each row's `text`, append `end_id` and write the table. Fail if it exists.

        Null or empty text is encoded as just `end_id`. Rows are sorted by `doc_id`, nulls first,
        then by text hash. Duplicate rows are preserved and other columns are ignored. Sorting runs
        before tokenization because texts are smaller than their token ids. Texts are never
        truncated, and empty input produces an empty table.
        """
        # Salt with the source partition id so range partitioning can split heavily duplicated rows.
        sort_cols = [*DOC_KEY, "origin"]
        n_partitions = task_count(self.spark)
        partition_id = F.spark_partition_id()
        texts = docs.select(
            *doc_key_columns(),
            partition_id.alias("origin"),
            sanitize_text().alias("text"),
        )
        sorted_texts = texts.repartitionByRange(
            n_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        encode = partial(
            _encode_partition, self.spark.sparkContext.broadcast(encoder), end_id
        )
        schema = "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
        encoded = batches.map_batches(sorted_texts, encode, schema).withColumn(
            "part", partition_id
        )
        encoded.write.options(**layout.options()).parquet(f"{self.path}/documents")

        parts = self._stored("documents").groupBy("part")
        part_sizes = parts.agg(F.sum("n_tokens").alias("part_tokens"))
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        part_sizes.withColumn("part_start", part_start).write.parquet(
            f"{self.path}/parts"
        )

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids`.

        Filters on `doc_id` prune row groups and pages, and token ids are read only if selected.
        """
        return self._placed(self._stored("documents"))

    def read_tokens(self, start: int, end: int) -> DataFrame:
        """Return `read` sliced to the token range `[start, end)`, scanning only the needed pages."""
        part_end = F.col("part_start") + F.col("part_tokens")
        parts = self._stored("parts").filter(
            (F.col("part_start") < end) & (part_end > start)
        )
        part_info = F.struct("part", "part_start")
        first, last = parts.agg(F.min(part_info), F.max(part_info)).first()
        if first is None or start >= end:
            return self.read().limit(0)
        docs = self._stored("documents")
        part = F.col("part")
        offset = F.col("offset")
        start_candidates = docs.filter(
            (part == first.part) & (offset <= max(0, start - first.part_start))
        )
        first_offset = start_candidates.agg(F.max(offset)).first()[0]
        lower_bound_filter = (part > first.part) | (part == first.part) & (
            offset >= first_offset
        )
        upper_bound_filter = (part < last.part) | (part == last.part) & (
            offset < end - last.part_start
        )

        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        docs_in_range = self._placed(
            docs.filter(lower_bound_filter & upper_bound_filter)
        )
        return docs_in_range.withColumns(
            {"start": slice_start, "n_tokens": slice_length, "token_ids": ids}
        )

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _placed(self, docs: DataFrame) -> DataFrame:
        # `parts` has one row per writer task, so it is small enough to broadcast.
        joined = docs.join(F.broadcast(self._stored("parts")), "part")
        start = (F.col("part_start") + F.col("offset")).alias("start")
        return joined.select("doc_id", start, "n_tokens", "token_ids")


def ids_crc32(spark: SparkSession, ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids encoded as little-endian 32-bit integers."""
    ship_library(spark)

    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = batches.list_offsets(id_lists).tolist()
        return pa.array(
            [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
        )

    return F.arrow_udf(checksums, "bigint")(ids)


def _encode_partition(
    encoder: Broadcast, end_id: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    batch_start = 0
    for batch in batches.slice_text_batches(rows, 4 << 20):
        ids = encoder.value.encode(batch["text"])
        raw_offsets = batches.list_offsets(ids)
        values = np.insert(ids.flatten().to_numpy(), raw_offsets[1:], end_id)
        offsets = raw_offsets + np.arange(len(raw_offsets))
        ids_with_eos = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        yield [
            batch["doc_id"],
            batch_start + offsets[:-1],
            np.diff(offsets),
            ids_with_eos,
        ]
        batch_start += len(values)
