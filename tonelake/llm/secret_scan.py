"""Detect and mask credentials in documents.

Three regexes match known secret formats. Every long token is also scored by how much more likely
it is to be a random string than an ordinary identifier. Rows are scanned independently, with no
shuffle.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.llm.batches import byte_set, is_in, find_runs, apply_text_udf
from tonelake.llm.randomness import ALPHABET, RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
MASK = "[SECRET]"
MIN_ASSIGNED_VALUE_LENGTH = 12

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_SYMBOL_BYTES = byte_set(b"/_=-")
_START_KEY = attrgetter("start")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


class Secret(NamedTuple):
    """A detected secret, with code point offsets. For assignments, `value_start` skips the name."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets with regexes, plus a model for tokens of at least `min_length` characters.

    A token is a secret if its log-likelihood ratio reaches both `min_ratio` and
    `min_ratio_per_character` times its length. Otherwise the same test is applied to each substring
    of at least `min_length` characters, to catch keys embedded in identifiers or paths.
    """

    model: RandomnessModel
    min_length: int = 16
    min_ratio: float = 16.0
    min_ratio_per_character: float = 0.75

    def spans(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of secret spans (`kind`, `start`, exclusive `end`); empty for null text."""
        return_type = "array<struct<kind: string, start: int, end: int>>"
        return self._column(spark, SecretScanner._spans, text, return_type)

    def masked(self, spark: SparkSession, text: Column) -> Column:
        """Replace each run of secret characters with `MASK`, preserving nulls."""
        return F.coalesce(
            self._column(spark, SecretScanner._changed, text, "string"), text
        )

    def find(self, texts: pa.Array) -> dict[int, list[Secret]]:
        """Return secrets by row index, sorted by start and then kind. Rows with none are omitted.

        Matches of the same kind never overlap. The model also scores tokens inside regex matches.
        """
        secrets_by_row: dict[int, list[Secret]] = {}
        for row, match in _find_matches(texts, _ASSIGNMENT_PATTERN):
            if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH:
                secrets_by_row.setdefault(row, []).append(
                    Secret("assign", *match.span(), match.start(2))
                )
        for kind, pattern in _TOKEN_PATTERNS.items():
            for row, match in _find_matches(texts, pattern):
                secrets_by_row.setdefault(row, []).append(
                    Secret(kind, *match.span(), match.start())
                )
        for row, match in _find_matches(
            texts, re.compile(f"[{ALPHABET}]{{{self.min_length},}}")
        ):
            for span in self._random_stretches(match[0]):
                start, end = (match.start() + offset for offset in span)
                secrets_by_row.setdefault(row, []).append(
                    Secret(RANDOM_KIND, start, end, start)
                )
        return {
            row: sorted(secrets, key=_START_KEY)
            for row, secrets in secrets_by_row.items()
        }

    def _needed(self, length: int) -> float:
        return max(self.min_ratio, self.min_ratio_per_character * length)

    def _random_stretches(self, token: str) -> list[tuple[int, int]]:
        """Return the token's full span if it is a secret, or else the spans of secrets within it.

        Overlapping spans are merged, and ends that lower the score are trimmed. Spans are then
        extended to the nearest separators, since a key's first or last characters can look
        non-random by chance.
        """
        scores = self.model.running_scores(token)
        if scores[-1] >= self._needed(len(token)):
            return [(0, len(token))]
        if (scores - np.minimum.accumulate(scores)).max() < self._needed(
            self.min_length
        ):
            return []
        starts, ends = self._passing_stretches(scores)
        if not len(starts):
            return []
        split_indices = (
            np.flatnonzero(starts[1:] >= np.maximum.accumulate(ends)[:-1]) + 1
        )
        is_separator = is_in(np.frombuffer(token.encode(), np.uint8), _SYMBOL_BYTES)
        segment_ids = 2 * np.cumsum(is_separator) - is_separator
        is_secret = np.zeros(segment_ids[-1] + 1, bool)
        for group_starts, group_ends in zip(
            np.split(starts, split_indices), np.split(ends, split_indices)
        ):
            start = group_starts[0] + scores[group_starts[0] : group_ends[0]].argmin()
            min_end = max(start, group_starts[-1]) + 1
            is_secret[
                segment_ids[
                    start : min_end + scores[min_end : group_ends.max() + 1].argmax()
                ]
            ] = True
        starts, ends, _ = find_runs(is_secret[segment_ids], np.array([0, len(token)]))
        return list(zip(starts.tolist(), ends.tolist()))

    def _passing_stretches(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of spans that meet the threshold, keeping the best per start.

        Once the threshold is proportional to the length, a span passes only if one of its halves
        does. Longer spans can therefore be skipped, keeping the cost linear in the token length.
        """
        best_scores = np.full(len(scores), -np.inf)
        ends = np.zeros(len(scores), np.int64)
        for length in range(self.min_length, len(scores)):
            half = length // 2
            if (
                half >= self.min_length
                and self.min_ratio_per_character * half >= self.min_ratio
            ):
                break
            span_scores = scores[length:] - scores[:-length]
            improved = np.flatnonzero(
                (span_scores >= self._needed(length))
                & (span_scores > best_scores[:-length])
            )
            best_scores[improved], ends[improved] = (
                span_scores[improved],
                improved + length,
            )
        starts = np.flatnonzero(ends)
        return starts, ends[starts]

    def _column(
        self, spark: SparkSession, method: Callable, text: Column, return_type: str
    ) -> Column:
        scanner_bc = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark, lambda texts: method(scanner_bc.value, texts), text, return_type
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        secrets_by_row = self.find(texts)
        spans = [
            [secret[:3] for secret in secrets_by_row.get(row, ())]
            for row in range(len(texts))
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    def _changed(self, texts: pa.Array) -> pa.Array:
        """Return the masked texts, with null for texts that contain no secrets."""
        masked = {
            row: _mask_text(texts[row].as_py(), secrets)
            for row, secrets in self.find(texts).items()
        }
        return pa.array(map(masked.get, range(len(texts))), pa.string())


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return `doc_id` and the secret `spans` for every row, including duplicates.

    Texts are never truncated, and null or empty texts have no spans. Spans with the same start are
    ordered by kind. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", scanner.spans(docs.sparkSession, F.col("text")).alias("spans")
    )


def mask_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Mask secrets in `text` and update `n_chars`, if present, for the modified rows.

    Overlapping secrets share one mask. All rows and columns are kept, including nulls and
    duplicates.
    """
    masked_text = scanner.masked(docs.sparkSession, F.col("text"))
    scanned = docs.select(F.struct("*").alias("row"), masked_text.alias("masked"))
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("masked") != F.col("row.text"), F.length("masked"))
        row = row.withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return scanned.select(row.alias("row")).select("row.*")


def _find_matches(
    texts: pa.Array, pattern: re.Pattern
) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index. Arrow's regex engine prefilters, as few texts match."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern.pattern)
    ).to_pylist():
        for match in pattern.finditer(texts[row].as_py()):
            yield row, match


def _mask_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not parts:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
