"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed is a mask over consecutive words whose hash ignores the positions marked 0. The
benchmark and the corpus are joined on seed hash, and each hit is verified by comparing the
surrounding words. See Kucherov, Noe and Roytberg, "Multiseed Lossless Filtration" (2005). A
size-capped Bloom filter drops non-matching seeds before the shuffle, so neither side has to fit
in memory.

A seed inside a template shared by many items is a hot key: it would pair all of those items with
every document containing the phrase. Hot (`crowded`) seeds are replaced with long seeds, each of
which confirms an overlap on its own. This bounds the number of passages per hit without missing
any. Items shorter than the window use only such self-verifying seeds, which are probed wherever
a segment of the item matches exactly.

Passages that occur in the same set of items form a passage class. Documents are matched to
classes, and a membership table maps each class to its items, so a passage is compared only once
regardless of how many items share it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tonelake.llm import batches
from tonelake.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    sanitize_text,
    exclude_documents,
)
from tonelake.operators.joins import skew_safe_join
from tonelake.storage.scratch import stage

MAX_PASSAGES_PER_SEED = 64
MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (36, 24, 12, 0)
_SEED_BATCH_SIZE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECE_SALT = xxh3_64_intdigest(b"piece")
# Short seeds carry context word hashes in `around`; long seeds carry a match bitmask in `proven`.
_SEED_COLUMNS = "seed bigint, n_words int, around array<bigint>, proven bigint"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    Words are lowercased runs of letters and digits, or single characters in scripts without
    spaces. Positions outside either text count as mismatches. A shorter item uses its own length
    as the window, with the same maximum mismatch ratio. The masks must detect every overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        if self.width > 63 or not all(
            mask[0] == mask[-1] == "1" for mask in self.masks
        ):
            raise ValueError(
                "masks must begin and end with 1, and the window must be shorter"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._survives(mask, mismatches) for mask in self.masks):
                raise ValueError(
                    f"the masks miss substitutions at the places {mismatches}"
                )

    def _survives(self, mask: str, mismatches: tuple[int, ...]) -> bool:
        slack = self.window - len(mask)
        alignments = (
            "0" * shift + mask + "0" * (slack - shift) for shift in range(slack + 1)
        )
        return any(
            all(alignment[pos] == "0" for pos in mismatches) for alignment in alignments
        )

    @property
    def reach(self) -> int:
        """Maximum number of words between the start of a window and a seed inside it."""
        return self.window - min(map(len, self.masks))

    @property
    def width(self) -> int:
        """Number of words spanned by all the windows that can contain a given seed."""
        return self.reach + self.window

    @property
    def needed(self) -> int:
        """Minimum number of matching words in a window."""
        return self.window - self.substitutions

    def tolerated(self, length: int) -> int:
        """Return the number of mismatches allowed in a window or short item of `length` words."""
        return length * self.substitutions // self.window

    def agreements(self, length: int) -> list[str]:
        """Return every allowed match pattern for a window or short item, with 1 for a match."""
        return [
            "".join("0" if pos in mismatches else "1" for pos in range(length))
            for count in range(self.tolerated(length) + 1)
            for mismatches in combinations(range(length), count)
        ]

    def pieces(self, length: int) -> tuple[str, np.ndarray]:
        """Return a short item's segment mask and offsets.

        Any overlap matches at least one segment exactly.
        """
        count = self.tolerated(length) + 1
        return "1" * (length // count), np.arange(count) * (length // count)

    @cached_property
    def long_masks(self) -> list[str]:
        """Distinct match patterns for a full window, without leading or trailing mismatches."""
        return sorted({mask.strip("0") for mask in self.agreements(self.window)})

    def equal_places(self, left: str, right: str) -> Column:
        """Return a bitmask of matching positions in two word hash arrays, ignoring 0 padding."""
        flags = (
            f"if({left}[{pos}] = {right}[{pos}] and {left}[{pos}] != 0, {1 << pos}L, 0L)"
            for pos in range(self.width)
        )
        return F.expr(" | ".join(flags))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    crowd: int = MAX_PASSAGES_PER_SEED,
) -> DataFrame:
    """Return one row per overlapping pair of document key and `item_id`, with `equal_words`.

    `benchmark` must have `item_id` and `text`. `equal_words` is the match count of the pair's best
    window, and a window counts for every item it overlaps. Null and empty texts on either side
    never match, duplicate rows count once, and other columns are ignored. Null ids are treated as
    a single item, texts are never truncated, and an empty input produces no rows.

    Seeds with more than `crowd` distinct passages are treated as hot keys. The threshold does not
    affect the result.
    """
    matches, members = _match_passage_classes(docs, benchmark, rule, crowd)
    pairs = matches.join(members, "passage_class").groupBy(*DOC_KEY, "item_id")
    return pairs.agg(F.max("equal_words").alias("equal_words"))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    crowd: int = MAX_PASSAGES_PER_SEED,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `first_item_id` and `equal_words` for each row.

    Summarizes `find_overlaps` without materializing its pairs. Null item ids sort last.
    """
    matches, members = _match_passage_classes(docs, benchmark, rule, crowd)
    matched_docs = matches.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("passage_class"), asc=False).alias("classes"),
        F.min("passage_class.first_item_id").alias("first_item_id"),
        F.max("equal_words").alias("equal_words"),
    )
    matched_docs = stage(
        matched_docs.withColumn("class_set", F.sha2(F.to_json("classes"), 256))
    )
    extra_counts = _count_additional_items(
        matched_docs.select("class_set", "classes").distinct(), stage(members)
    )
    n_items = F.col("classes")[0]["size"] + F.zeroifnull("n_further")
    summary = skew_safe_join(matched_docs, extra_counts, ["class_set"], "left").select(
        *DOC_KEY, n_items.alias("n_items"), "first_item_id", "equal_words"
    )
    return skew_safe_join(
        docs.select(*doc_key_columns()), summary, DOC_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "first_item_id",
        F.zeroifnull("equal_words").alias("equal_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that `find_overlaps` would match, preserving all columns."""
    matches, _ = _match_passage_classes(docs, benchmark, rule, MAX_PASSAGES_PER_SEED)
    return exclude_documents(docs, stage(matches.select(*DOC_KEY).distinct()))


def _match_passage_classes(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return verified windows (document key, `passage_class`, `equal_words`) and class members."""
    index, members, crowded = _build_seed_index(benchmark, rule, crowd)
    lengths = index.filter(F.col("length") < rule.window).select("length").distinct()
    short_lengths = sorted(row.length for row in lengths.collect())
    hits = batches.map_batches(
        docs.select(*doc_key_columns(), sanitize_text().alias("text")),
        partial(
            _document_seeds, rule, crowded, _build_bloom_filter(index), short_lengths
        ),
        f"doc_id bigint, text_hash bigint, {_SEED_COLUMNS}",
    )
    match_mask = F.coalesce("proven", rule.equal_places("around", "passage")).alias(
        "agreeing"
    )
    candidates = hits.join(index, "seed").select(
        *DOC_KEY, "passage_class", "proven", match_mask
    )

    windows = candidates.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(rule.reach)))
    )
    match_count = F.expr(
        f"bit_count(shiftright(agreeing, shift) & {(1 << rule.window) - 1}L)"
    )
    is_overlap = F.isnotnull("proven") | (F.col("equal_words") >= rule.needed)
    verified = windows.withColumn("equal_words", match_count).filter(is_overlap)
    return verified.select(*DOC_KEY, "passage_class", "equal_words"), members


def _count_additional_items(class_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct items in each class set that are not in its first (largest) class.

    The largest class is never expanded because it may span the whole benchmark, e.g. a template.
    """
    largest = F.col("classes")[0].alias("largest")
    classes = class_sets.select(
        "class_set", largest, F.explode("classes").alias("passage_class")
    )
    other_members = classes.filter("passage_class != largest").join(
        members, "passage_class"
    )
    largest_members = members.withColumnRenamed("passage_class", "largest")
    extra_items = skew_safe_join(
        other_members, largest_members, ["largest", "item_id"], "anti"
    ).select("class_set", "item_id")
    return (
        extra_items.distinct().groupBy("class_set").agg(F.count("*").alias("n_further"))
    )


def _build_seed_index(
    benchmark: DataFrame, rule: OverlapRule, crowd: int
) -> tuple[DataFrame, DataFrame, Broadcast | None]:
    """Return the seed index, the class membership table and a Bloom filter of any hot seeds.

    Hot seeds, those with more than `crowd` passages, are excluded from the index.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    length = F.least("n_words", F.lit(rule.window))
    keys = ["seed", "passage", "length"]

    def extract_passages(crowded: Broadcast | None) -> DataFrame:
        schema = f"item_id bigint, {_SEED_COLUMNS}"
        seeds = batches.map_batches(items, partial(_item_seeds, rule, crowded), schema)
        return (
            seeds.select("seed", "around", length, "item_id")
            .toDF(*keys, "item_id")
            .distinct()
        )

    passages, crowded = stage(extract_passages(None)), None
    # Short items have no longer seeds to fall back on, and do not need any.
    window_passages = passages.filter(F.col("length") == rule.window)
    passage_counts = window_passages.select(*keys).distinct().groupBy("seed").count()
    hot_seeds = passage_counts.filter(F.col("count") > crowd).select("seed")
    if not hot_seeds.isEmpty():
        crowded = _build_bloom_filter(hot_seeds)
        passages = stage(extract_passages(crowded).join(hot_seeds, "seed", "anti"))
    index = stage(
        passages.groupBy(*keys).agg(_passage_class_key().alias("passage_class"))
    )
    members = (
        skew_safe_join(passages, index, keys)
        .select("passage_class", "item_id")
        .distinct()
    )
    return index, members, crowded


def _passage_class_key() -> Column:
    """Aggregate a group's distinct items into a key: item count, minimum id and a 128-bit hash."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    )
    return F.struct(
        F.count("*").alias("size"), F.min("item_id").alias("first_item_id"), *hashes
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of `seed` values. Hitting the size cap only adds false positives."""
    n_bits = min(MAX_FILTER_BITS, 64 << seeds.count().bit_length())
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits = seeds.select(F.explode(F.array(*probes)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit)))")
    )
    indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bitmap = np.zeros(n_bits // 64, np.uint64)
    bitmap[indices] = values.view(np.uint64)
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bloom_filter(
    bitmap: np.ndarray, seeds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    for shift in _PROBE_SHIFTS:
        bit = seeds[positions] >> shift & 64 * len(bitmap) - 1
        positions = positions[bitmap[(bit >> 6).view(np.int64)] >> (bit & 63) & 1 == 1]
    return positions


class _WordHashes:
    """Flattened word hashes for a batch of texts, used to compute spaced seeds."""

    def __init__(self, batch: pa.RecordBatch, rule: OverlapRule):
        spaced = pc.replace_substring_regex(
            batch["text"], _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        words, self._firsts = batches.split_lowercase_words(spaced, with_digits=True)
        self._keys = batch.drop_columns("text")
        self._rule = rule
        self._count = len(words)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(self._firsts))
        self._owners = np.pad(row_indices, (0, rule.window), constant_values=-1)
        self._hashes = np.pad(_hash_words(words), (0, rule.window))

    def __len__(self) -> int:
        return self._count

    def starts(self, length: int) -> np.ndarray:
        """Return the start position of each text with exactly `length` words."""
        return self._firsts[:-1][np.diff(self._firsts) == length]

    def lengths(self, positions: np.ndarray) -> np.ndarray:
        """Return the word count of the text containing each position."""
        return np.diff(self._firsts)[self._owners[positions]]

    def seeds(
        self, number: int, mask: str, positions: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the words selected by `mask` at `positions` (default: all), salted with `number`.

        Return the hashes and the indices of those that do not cross a text boundary.
        """

        def lead(values: np.ndarray, offset: int) -> np.ndarray:
            return values[offset : offset + self._count][positions]

        in_bounds = lead(self._owners, 0) == lead(self._owners, len(mask) - 1)
        seeds = np.full(len(in_bounds), number, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds *= _HASH_MULTIPLIER
            seeds += lead(self._hashes, offset)
        return seeds, np.flatnonzero(in_bounds)

    def rows(
        self, seeds: np.ndarray, positions: np.ndarray, match_mask: int | None
    ) -> Iterator[list]:
        """Yield the source row keys and `_SEED_COLUMNS` for the given seeds in bounded batches."""
        for start in range(0, len(positions), _SEED_BATCH_SIZE):
            chunk = slice(start, start + _SEED_BATCH_SIZE)
            pos = positions[chunk]
            row_indices = self._owners[positions[chunk]]
            begin = self._firsts[row_indices]
            end = self._firsts[row_indices + 1]
            yield [
                *self._keys.take(row_indices).columns,
                seeds[chunk].view(np.int64),
                end - begin,
                (
                    pa.nulls(len(pos), pa.list_(pa.int64()))
                    if match_mask
                    else self._around(pos, begin, end)
                ),
                pa.repeat(pa.scalar(match_mask, pa.int64()), len(pos)),
            ]

    def _around(
        self, positions: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> pa.ListArray:
        indices = positions[:, None] + np.arange(-self._rule.reach, self._rule.window)
        in_bounds = (indices >= begin[:, None]) & (indices < end[:, None])
        context = np.where(in_bounds, self._hashes.take(indices, mode="clip"), 0).view(
            np.int64
        )
        offsets = np.arange(0, context.size + 1, self._rule.width, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, context.ravel())


def _item_seeds(
    rule: OverlapRule, crowded: Broadcast | None, rows: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    """Yield all seeds for benchmark items.

    The segment seeds of short items only populate the Bloom filter; documents never emit them.
    """
    for batch in batches.slice_text_batches(rows):
        words = _WordHashes(batch, rule)
        yield from _window_seeds(words, rule, crowded, None, min_words=rule.window)
        for length in range(1, rule.window):
            starts, (segment_mask, offsets) = words.starts(length), rule.pieces(length)
            positions = (starts[:, None] + offsets).ravel()
            yield from words.rows(
                words.seeds(_PIECE_SALT, segment_mask, positions)[0], positions, None
            )
            yield from _short_item_seeds(words, rule, None, length, starts)


def _document_seeds(
    rule: OverlapRule,
    crowded: Broadcast | None,
    wanted: Broadcast,
    short_lengths: list[int],
    rows: Iterable[pa.RecordBatch],
) -> Iterator[list]:
    """Yield the document seeds that pass the `wanted` Bloom filter.

    Covers both full windows and short items with a word count in `short_lengths`.
    """
    for batch in batches.slice_text_batches(rows):
        words = _WordHashes(batch, rule)
        yield from _window_seeds(words, rule, crowded, wanted, min_words=rule.needed)
        for length in short_lengths:
            segment_mask, offsets = rule.pieces(length)
            positions = _filter_seed_positions(
                wanted, *words.seeds(_PIECE_SALT, segment_mask)
            )
            starts = np.unique(positions[:, None] - offsets)
            yield from _short_item_seeds(words, rule, wanted, length, starts)


def _window_seeds(
    words: _WordHashes,
    rule: OverlapRule,
    crowded: Broadcast | None,
    wanted: Broadcast | None,
    min_words: int,
) -> Iterator[list]:
    """Yield short seeds for texts of at least `min_words`, plus long seeds around hot seeds."""
    hot_positions = np.empty(0, np.int64)
    for salt, mask in enumerate(rule.masks):
        seeds, valid_indices = words.seeds(salt, mask)
        hits = _filter_seed_positions(wanted, seeds, valid_indices)
        hits = hits[words.lengths(hits) >= min_words]
        yield from words.rows(seeds[hits], hits, None)
        if crowded:
            hot_positions = np.union1d(
                hot_positions, _probe_bloom_filter(crowded.value, seeds, valid_indices)
            )
    if not len(hot_positions):
        return
    positions = np.unique(
        np.maximum(hot_positions[:, None] - np.arange(rule.reach + 1), 0)
    )
    for salt, mask in enumerate(rule.long_masks, len(rule.masks)):
        seeds, valid_indices = words.seeds(salt, mask, positions)
        hits = _filter_seed_positions(wanted, seeds, valid_indices)
        hits = hits[words.lengths(positions[hits]) >= min_words]
        yield from words.rows(
            seeds[hits], positions[hits], int(mask[::-1], 2) << rule.reach
        )


def _short_item_seeds(
    words: _WordHashes,
    rule: OverlapRule,
    wanted: Broadcast | None,
    length: int,
    starts: np.ndarray,
) -> Iterator[list]:
    """Yield self-verifying seeds for an item of `length` words aligned at each of `starts`."""
    for pattern in rule.agreements(length):
        mask = pattern.strip("0")
        positions = starts + pattern.index("1")
        positions = positions[(positions >= 0) & (positions < len(words))]
        seeds, valid_indices = words.seeds(
            xxh3_64_intdigest(pattern.encode()), mask, positions
        )
        hits = _filter_seed_positions(wanted, seeds, valid_indices)
        yield from words.rows(
            seeds[hits], positions[hits], int(mask[::-1], 2) << rule.reach
        )


def _filter_seed_positions(
    wanted: Broadcast | None, seeds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return _probe_bloom_filter(wanted.value, seeds, positions) if wanted else positions


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[encoded.indices.to_numpy()]
