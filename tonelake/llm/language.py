"""Word-based language identification with backoff to shorter character n-grams.

See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A
known word is scored by its log frequency in each language, and an out-of-vocabulary (OOV) word by
the mean log frequency of its longest known n-grams. A text's scores are summed over all its words.

Frequent words are broadcast and are enough to classify most texts, because the top language leads
by more than the remaining words could contribute. For unresolved texts, the remaining words are
joined with the full vocabulary, and OOV words with all n-grams, so the model can be of any size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.llm import batches
from tonelake.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    sanitize_text,
    exclude_documents,
)
from tonelake.operators.joins import skew_safe_join
from tonelake.session import task_count
from tonelake.storage.scratch import stage

UNDETERMINED = "und"
WORD = 0
# A feature unseen in a language is scored as if it occurred this often in the largest language.
UNSEEN_PSEUDOCOUNT = 0.1
# Longer words are looked up only through the join, which bounds the broadcast size.
MAX_FREQUENT_WORD_LENGTH = 64
# Scores are fixed-point integers (millionths of a nat), so their sums are order-independent.
UNITS_PER_NAT = 1_000_000
# With this margin over all other languages, the probability rounds to 1.
CERTAINTY_MARGIN = 32 * UNITS_PER_NAT


@dataclass(frozen=True)
class FrequentWords:
    """Broadcast lookup table mapping each frequent word to its languages and their gains.

    A gain is a log frequency relative to that of an unseen feature, a baseline shared by all
    languages. Every word, broadcast or not, adds between 0 and `greatest_gain` to a score.
    """

    words: pa.Array
    languages: pa.ListArray
    gains: pa.ListArray
    n_languages: int
    greatest_gain: int

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's partial `scores` and the `open_words` that could change its result.

        `scores` is null for texts that contain no letters.
        """
        words, word_offsets = batches.split_lowercase_words(texts, with_digits=False)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        rows = self._find(words)
        is_frequent = rows >= 0
        scores = self._sums(rows[is_frequent], text_indices[is_frequent], len(texts))

        n_unscored = np.bincount(text_indices[~is_frequent], minlength=len(texts))
        threshold = (
            scores.max(axis=1) - n_unscored * self.greatest_gain - CERTAINTY_MARGIN
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        is_unresolved = has_letter & ((scores > threshold[:, None]).sum(axis=1) > 1)
        unscored_words = pa.ListArray.from_arrays(
            batches.lengths_to_offsets(n_unscored * is_unresolved),
            words.filter(~is_frequent & is_unresolved[text_indices]),
        )
        offsets = np.arange(0, scores.size + 1, self.n_languages, dtype=np.int32)
        partial_scores = pa.ListArray.from_arrays(
            offsets, scores.ravel(), mask=pa.array(~has_letter)
        )
        return pa.StructArray.from_arrays(
            [partial_scores, unscored_words], ["scores", "open_words"]
        )

    def _find(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index in the lookup table, or -1 if it is missing."""
        encoded = words.dictionary_encode()
        return batches.lookup_row_indices(self.words, encoded.dictionary)[
            encoded.indices.to_numpy()
        ]

    def _sums(
        self, rows: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Sum the gains of the given lookup rows into an `(n_texts, n_languages)` matrix."""
        languages = self.languages.take(rows)
        parent_indices = pc.list_parent_indices(languages).to_numpy()
        flat_indices = (
            text_indices[parent_indices] * self.n_languages
            + languages.flatten().to_numpy()
        )
        gains = self.gains.take(rows).flatten().to_numpy()
        sums = np.bincount(flat_indices, gains, n_texts * self.n_languages)
        return sums.astype(np.int64).reshape(n_texts, self.n_languages)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with sorted languages and materialized word and n-gram `gains`."""

    languages: list[str]
    longest_gram: int = 0
    features: DataFrame | None = None
    frequent: FrequentWords | None = None

    @classmethod
    def train(
        cls, labelled: DataFrame, max_ngram_size: int = 4, held_words: int = 300_000
    ) -> "LanguageModel":
        """Train on word and n-gram counts from the full `text` of every row with a `lang`.

        No features are pruned; `held_words` only limits how many words are broadcast and does not
        affect results. Null texts are skipped, duplicate rows are counted each time, and other
        columns are ignored. Empty input yields a model with no languages.
        """
        texts = labelled.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        schema = "lang string, word string, count bigint"
        partial_counts = batches.map_batches(texts.dropna(), _count_words, schema)
        repartitioned = partial_counts.repartition(
            task_count(labelled.sparkSession), "word"
        )
        total_count = F.sum("count").alias("count")
        words = stage(repartitioned.groupBy("lang", "word").agg(total_count))
        ngrams = stage(
            _explode_ngrams(words, max_ngram_size)
            .groupBy("lang", "feature", "size")
            .agg(total_count)
        )
        counts = ngrams.union(words.select("lang", "word", F.lit(WORD), "count"))

        sums = counts.groupBy("size", "lang").sum("count").collect()
        totals = {(size, lang): total for size, lang, total in sums}
        languages = sorted({lang for _, lang in totals})
        if not languages:
            return cls([])
        features = stage(_with_gains(counts, totals, languages))
        short_words = features.filter(
            (F.col("size") == WORD) & (F.length("feature") <= MAX_FREQUENT_WORD_LENGTH)
        )
        lookup_table = (
            _most_frequent_words(short_words, held_words)
            .select("feature", "languages", "gains")
            .toArrow()
        )
        max_gain = math.ceil(
            UNITS_PER_NAT * math.log(max(totals.values()) / UNSEEN_PSEUDOCOUNT)
        )
        columns = (column.combine_chunks() for column in lookup_table.columns)
        frequent_words = FrequentWords(*columns, len(languages), max_gain)
        gains = F.map_from_arrays("languages", "gains").alias("gains")
        return cls(
            languages,
            max_ngram_size,
            features.select("size", "feature", gains),
            frequent_words,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's document key, most likely `lang` and its probability as `score`.

        Ties go to the first language in sort order. Null texts and texts with no letters get `und`
        with a score of 0, as do all texts if the model has no languages. Texts are never truncated,
        duplicate rows are preserved, and other columns are ignored. Empty input yields no rows.
        """
        if not self.languages:
            default_columns = F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias(
                "score"
            )
            return docs.select(*doc_key_columns(), *default_columns)
        broadcast_words = docs.sparkSession.sparkContext.broadcast(self.frequent)
        partial_result = batches.apply_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_words.value.score(texts),
            F.col("text"),
            "struct<scores: array<bigint>, open_words: array<string>>",
        )
        unresolved_result = F.when(
            F.size("begun.open_words") > 0, F.col("begun")
        ).alias("begun")
        scored = docs.select(*doc_key_columns(), partial_result.alias("begun"))
        predictions = stage(
            scored.select(*DOC_KEY, *self._verdict("begun.scores"), unresolved_result)
        )

        unresolved = predictions.filter("begun is not null").select(*DOC_KEY, "begun.*")
        final_scores = self._completed(unresolved.dropDuplicates(DOC_KEY))
        rescored = skew_safe_join(unresolved.select(*DOC_KEY), final_scores, DOC_KEY)
        resolved = predictions.filter("begun is null").drop("begun")
        return resolved.union(rescored.select(*DOC_KEY, *self._verdict("scores")))

    def _completed(self, unresolved: DataFrame) -> DataFrame:
        """Add the scores of `open_words` to the partial `scores` for each document key."""
        words = unresolved.select(*DOC_KEY, F.explode("open_words").alias("word"))
        vocabulary = (
            self.features.filter(F.col("size") == WORD)
            .drop("size")
            .toDF("word", "gains")
        )
        joined = stage(skew_safe_join(words, vocabulary, ["word"], "left"))
        word_gains = joined.select(*DOC_KEY, F.explode("gains").alias("number", "gain"))
        partial_scores = unresolved.drop("open_words").union(
            self._backed_off(joined.filter("gains is null"))
        )
        all_gains = word_gains.union(
            partial_scores.select(*DOC_KEY, F.posexplode("scores"))
        )
        sums = all_gains.groupBy(*DOC_KEY, "number").agg(F.sum("gain").alias("sum"))
        sorted_sums = F.sort_array(F.collect_list(F.struct("number", "sum")))
        return sums.groupBy(*DOC_KEY).agg(sorted_sums["sum"].alias("scores"))

    def _backed_off(self, oov_words: DataFrame) -> DataFrame:
        """Score each OOV `word` by the mean gains of its longest known n-grams.

        Returns the document key and `scores`. Words are deduplicated before n-gram extraction. Word
        length is unbounded, so n-grams are shuffled with the word's digest instead of the word.
        """
        digest = F.unhex(F.md5("word")).alias("digest")
        ngrams = _explode_ngrams(
            oov_words.select("word").distinct().select("word", digest),
            self.longest_gram,
        )
        ngram_features = self.features.filter(F.col("size") != WORD)
        matched = skew_safe_join(
            ngrams.drop("word"), ngram_features, ["size", "feature"]
        )
        gains = (
            F.try_element_at("gains", F.lit(i)) for i in range(len(self.languages))
        )
        means = F.array(
            *(F.rint(F.avg(F.zeroifnull(gain))).cast("bigint") for gain in gains)
        )
        by_size = matched.groupBy("digest", "size").agg(means.alias("scores"))
        word_scores = by_size.groupBy("digest").agg(
            F.max_by("scores", "size").alias("scores")
        )
        return skew_safe_join(
            oov_words.select(*DOC_KEY, digest), word_scores, ["digest"]
        ).drop("digest")

    def _verdict(self, scores_col: str) -> tuple[Column, Column]:
        """Build the `lang` and `score` columns from a nullable array of per-language scores."""
        max_score = F.array_max(scores_col)
        lang = F.get(
            F.lit(self.languages),
            (F.array_position(scores_col, max_score) - 1).cast("int"),
        )
        exp_sum = F.aggregate(
            scores_col,
            F.lit(0.0),
            lambda acc, x: acc + F.exp((x - max_score) / UNITS_PER_NAT),
        )
        probability = F.zeroifnull(F.round(1 / exp_sum, 9))
        return F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"), probability.alias(
            "score"
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Iterable[str] = (),
) -> DataFrame:
    """Keep rows whose language score exceeds `min_score`, preserving all columns.

    If `wanted` is given, only those languages are kept. Null texts and texts with no letters are
    always dropped; a model with no languages keeps everything else. Each row is evaluated
    independently on its full text, so duplicates are preserved and empty input yields no rows.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    is_accepted = F.col("lang").isin(list(wanted) or model.languages) & (
        F.col("score") > min_score
    )
    return exclude_documents(
        docs, stage(model.identify(docs).filter(~is_accepted).select(*DOC_KEY))
    )


def _count_words(labelled: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in labelled:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = [
                pc.value_counts(
                    batches.split_lowercase_words(texts[rows], with_digits=False)[0]
                )
                for rows in batches.slice_by_bytes(texts)
            ]
            counts = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
            sums = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            for chunk in sums.to_batches():
                yield [
                    pa.repeat(lang, len(chunk)),
                    chunk["values"],
                    chunk["counts_sum"],
                ]


def _explode_ngrams(words: DataFrame, max_ngram_size: int) -> DataFrame:
    """Explode each space-padded `word` into one row per n-gram, adding `size` and `feature`."""
    # Indexing into a UTF-8 string requires a scan, so split long words into short chunks first.
    chunk_size = 64
    pattern = F.lit(
        f"(?=(.{{1,{chunk_size + max_ngram_size - 1}}})).{{1,{chunk_size}}}"
    )
    chunks = F.regexp_extract_all(F.concat(F.lit(" "), "word", F.lit(" ")), pattern)
    sizes = F.explode(F.lit(list(range(1, max_ngram_size + 1))))
    last_start = F.least(F.col("length") - F.col("size") + 1, F.lit(chunk_size))
    return (
        words.withColumn("part", F.explode(chunks))
        .select("*", F.length("part").alias("length"), sizes.alias("size"))
        .filter("size <= length")
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("feature", F.substring("part", F.col("start"), F.col("size")))
        .filter(F.col("feature") != " ")
        .drop("part", "length", "start")
    )


def _with_gains(counts: DataFrame, totals: dict, languages: list[str]) -> DataFrame:
    """Return one row per feature with its language indices, gains and binned max gain (`best`)."""
    max_totals = {
        size: max(n for (s, _), n in totals.items() if s == size) for size, _ in totals
    }
    scales = [
        (
            size,
            lang,
            languages.index(lang),
            max_totals[size] / total / UNSEEN_PSEUDOCOUNT,
        )
        for (size, lang), total in totals.items()
    ]
    table = pa.table(list(zip(*scales)), names=["size", "lang", "number", "scale"])
    scaled = counts.join(
        F.broadcast(counts.sparkSession.createDataFrame(table)), ["size", "lang"]
    )
    gain = F.rint(UNITS_PER_NAT * F.log(F.col("count") * F.col("scale"))).cast("int")
    entry = F.struct(F.col("number").cast("int").alias("number"), gain.alias("gain"))
    features = scaled.groupBy("size", "feature").agg(
        F.collect_list(entry).alias("entries")
    )
    return features.select(
        "size",
        "feature",
        F.col("entries.number").alias("languages"),
        F.col("entries.gain").alias("gains"),
        F.floor(F.array_max("entries.gain") / UNITS_PER_NAT * 100).alias("best"),
    )


def _most_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` top words by `best`, using a histogram cutoff to avoid a full sort."""
    for gain_bin, count in sorted(
        words.groupBy("best").count().collect(), reverse=True
    ):
        if (limit := limit - count) < 0:
            return words.filter(F.col("best") > gain_bin)
    return words
