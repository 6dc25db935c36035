"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Texts are pre-tokenized into words, and merges are applied once per distinct word (see `merges`).
The tokenizer file supplies the vocabulary, the merge rules and the pre-tokenization pattern.
"""

import hashlib
import json
import re
import string
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tonelake.llm import batches
from tonelake.llm.merges import GAP, MergeRules
from tonelake.shipping import ship_library

# A byte-level vocabulary maps these bytes to their own code points, and the rest to 256 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + n): b for n, b in enumerate(_UNPRINTABLE)
}
_ASCII_LETTERS = batches.byte_set(string.ascii_letters.encode())
# Newline and punctuation, excluding characters commonly used in added tokens.
_DELIMITER_BYTES = batches.byte_set(
    set(f"\n{string.punctuation}".encode()) - set(b"<>[]|_")
)
# Latin letters with an optional leading space form a single word in every Unicode version.
_SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"


class BytePairCodec:
    """A byte-level BPE tokenizer built from the JSON contents of a `tokenizers` file.

    Token IDs match that library's output without special tokens, truncation or padding. Added
    tokens found in the text are encoded as their own IDs. Other configurations are rejected.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        rules = spec["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        symbols = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._byte_ids = np.array([vocabulary[symbol] for symbol in symbols], np.int32)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_bytes = {
            token_id: (
                token.encode()
                if token in self._added
                else bytes(map(_CHAR_TO_BYTE.get, token))
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

    def encoded(self, spark: SparkSession, text: Column) -> Column:
        """Encode a text column into a struct of `token_ids` and `is_lossless`.

        `is_lossless` is true if the IDs decode back to the text. Null and empty texts have no IDs.
        """
        return_type = "struct<token_ids: array<int>, is_lossless: boolean>"
        return self._column(spark, BytePairCodec._encode_checked, text, return_type)

    def decoded(self, spark: SparkSession, ids: Column) -> Column:
        """Decode a column of token ID arrays into text, treating null arrays as empty."""
        ship_library(spark)
        broadcast_codec = spark.sparkContext.broadcast(self)

        def decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_codec.value.decode(id_lists)

        return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array()))

    def audited(self, spark: SparkSession, text: Column) -> Column:
        """Round-trip the text and return a struct of `n_tokens`, `ids_sha256` and `decoded_sha256`.

        The IDs are hashed as little-endian 32-bit integers and never leave the Python worker.
        """
        return_type = (
            "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
        )
        return self._column(spark, BytePairCodec._audit, text, return_type)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts into IDs, merging each distinct piece (see `_word_boundary_mask`) once."""
        data, offsets = batches.to_byte_buffer(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids = self._cache(batches.from_byte_buffer(data, piece_offsets))
        return batches.concat_lists(ids, np.searchsorted(piece_offsets, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ID lists into text. Null and unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        data, offsets = batches.to_byte_buffer(self._spellings.take(lookup_ids))
        raw = batches.from_byte_buffer(
            data, offsets[batches.list_offsets(ids)], pa.binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    @cached_property
    def _cache(self) -> batches.PieceCache:
        return batches.PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces into IDs, pre-tokenizing only those that may contain multiple words."""
        data, offsets = batches.to_byte_buffer(pieces)
        ids, word_starts = self._byte_ids[data], []
        indices_to_split = np.flatnonzero(
            pc.invert(pc.match_substring_regex(pieces, _SINGLE_WORD_PATTERN))
        )
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for start, piece in zip(
            offsets[indices_to_split].tolist(),
            pieces.take(indices_to_split).to_pylist(),
        ):
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    lengths = [len(part.encode())]
                    ids[start], ids[start + 1 : start + lengths[0]] = (
                        self._added[part],
                        GAP,
                    )
                else:
                    lengths = [len(word) for word, _ in pre_tokenize(part)]
                for length in lengths:
                    word_starts.append(start)
                    start += length
        word_offsets = np.union1d(offsets, np.array(word_starts, np.int64))
        merged = self._merges.apply_all(ids, word_offsets)
        return batches.concat_lists(merged, np.searchsorted(word_offsets, offsets))

    def _encode_checked(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, is_lossless], ["token_ids", "is_lossless"]
        )

    def _audit(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        ids_per_text = np.split(
            ids.flatten().to_numpy().astype("<u4"), batches.list_offsets(ids)[1:-1]
        )
        decoded = self.decode(ids).cast(pa.binary()).to_pylist()
        digests = [
            [hashlib.sha256(x).hexdigest() for x in buffers]
            for buffers in (ids_per_text, decoded)
        ]
        fields = [pc.list_value_length(ids).cast(pa.int64()), *map(pa.array, digests)]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    def _column(
        self, spark: SparkSession, method: Callable, text: Column, return_type: str
    ) -> Column:
        broadcast_codec = spark.sparkContext.broadcast(self)
        return batches.apply_text_udf(
            spark, lambda texts: method(broadcast_codec.value, texts), text, return_type
        )


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids`, `is_lossless` and `n_tokens`.

    Duplicate rows are preserved. Null and empty texts have no IDs, and text is never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    encoded_df = docs_df.select(
        "doc_id", codec.encoded(docs_df.sparkSession, F.col("text")).alias("encoded")
    )
    n_tokens = F.size("encoded.token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "encoded.*", n_tokens)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the output of `encode_documents`; texts that were null become empty strings."""
    text = codec.decoded(encoded_df.sparkSession, F.col("token_ids"))
    return encoded_df.select("doc_id", text.alias("text"))


def audit_round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return `doc_id` and the `BytePairCodec.audited` fields for each row."""
    audit = codec.audited(docs_df.sparkSession, F.col("text"))
    return docs_df.select("doc_id", audit.alias("audit")).select("doc_id", "audit.*")


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag positions that are pre-tokenizer word boundaries regardless of the surrounding text.

    These are spaces guaranteed not to follow whitespace, and delimiters that follow an ASCII
    letter. In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_boundary = np.append(data == ord(" "), False)
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= batches.is_in(data[:-1], _ASCII_LETTERS) & batches.is_in(
        data[1:], _DELIMITER_BYTES
    )
    return is_boundary


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_plain_token, spec["added_tokens"]))
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _is_plain_token(token: dict) -> bool:
    """Check that an added token matches only its exact content and spans no word boundary."""
    content = token["content"].encode()
    has_boundary = (
        b" " in content or _word_boundary_mask(np.frombuffer(content, np.uint8)).any()
    )
    return not (
        has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
    )
