"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each is a trigram model, interpolated with lower-order estimates. A string's score is the
log-likelihood ratio of the random model to the ordinary one.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.llm.corpus import bounded_sample, sanitize_text

# Characters allowed in keys, tokens and identifiers. Any other character is a delimiter.
ALPHABET = string.digits + string.ascii_letters + "+/_=-"
_START_SYMBOL = " "
_CHAR_CODES = bytes(
    (_START_SYMBOL + ALPHABET).find(chr(value)) % 256 for value in range(256)
)
_NUM_SYMBOLS = len(_START_SYMBOL + ALPHABET)
# Classes: start symbol, digits, lowercase letters, uppercase letters and punctuation.
_CHAR_CLASSES = np.repeat(range(5), [1, 10, 26, 26, 5])
# Weight of the lower-order estimate during interpolation, as a pseudocount.
_PRIOR_WEIGHT = 20.0

# Words that are common in code, paths and settings, and may be missing from a corpus of prose.
CODE_WORDS = """
    abstract access account action adapter address admin api application array async auth base
    buffer build builder button cache callback channel check class client column command config
    connection container content context controller count create current custom data database date
    default delete description device directory display document download element enable error event
    exception export factory field file filter format function get global group handler header home
    http image implementation import index info input instance interface internal item json key
    layout length library link list listener load local lock login manager map max message method
    min model module name network node number object option output package page parse password path
    policy pool private process property provider proxy public query queue read request resource
    response result schema search secret server service session set settings size source state
    static status storage stream string system table target task template test text thread time
    timeout token type update url user util validate value version view window worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios for each character given the two preceding characters."""

    ratios: np.ndarray

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Train on trigram counts from all `sample` strings, labelled by `is_random`.

        Rows with a null are skipped. A class with no samples falls back to a uniform prior.
        """
        tokens = F.explode(F.regexp_extract_all("sample", F.lit(f"[{ALPHABET}]+"), 0))
        starts = F.explode(F.sequence(F.lit(1), F.length("piece")))
        trigram = F.substring(
            F.concat(F.lit(2 * _START_SYMBOL), "piece"), F.col("start"), 3
        )
        transitions = (
            samples.filter(F.col("is_random").isNotNull())
            .select("is_random", tokens.alias("piece"))
            .withColumn("start", starts)
            .groupBy(F.col("is_random").cast("int"), trigram.alias("triple"))
            .count()
        )
        labels, trigrams, trigram_counts = transitions.toArrow().columns
        counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
        codes = _encode("".join(trigrams.to_pylist()).encode()).reshape(-1, 3)
        counts[labels.to_numpy(), *codes.T] = trigram_counts.to_numpy()
        ordinary_log_probs, random_log_probs = map(_log_probabilities, counts)
        return cls((random_log_probs - ordinary_log_probs).astype(np.float32))

    def score(self, token: str) -> float:
        """Return the log-likelihood ratio (nats) of an `ALPHABET` string; positive means random."""
        return float(self.running_scores(token)[-1])

    def running_scores(self, token: str) -> np.ndarray:
        """Return the `score` of every prefix, from the empty string to the full token."""
        codes = _encode((2 * _START_SYMBOL + token).encode())
        ratios = self.ratios[codes[:-2], codes[1:-1], codes[2:]]
        return np.concatenate([[0.0], ratios.cumsum(dtype=np.float64)])


def _encode(text: bytes) -> np.ndarray:
    return np.frombuffer(text.translate(_CHAR_CODES), np.uint8)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the log of the mean of the character and character-class probability estimates.

    The class estimate avoids near-zero probabilities for words from languages unseen in training.
    """
    class_counts = np.zeros(3 * [_CHAR_CLASSES.max() + 1])
    np.add.at(class_counts, np.ix_(_CHAR_CLASSES, _CHAR_CLASSES, _CHAR_CLASSES), counts)
    class_probs = _interpolated_probabilities(class_counts)[
        np.ix_(_CHAR_CLASSES, _CHAR_CLASSES, _CHAR_CLASSES)
    ]
    return np.log(
        (
            _interpolated_probabilities(counts)
            + class_probs / np.bincount(_CHAR_CLASSES)[_CHAR_CLASSES]
        )
        / 2
    )


def _interpolated_probabilities(counts: np.ndarray) -> np.ndarray:
    estimate = np.full(len(counts), 1 / len(counts))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        estimate = (ngram_counts + _PRIOR_WEIGHT * estimate) / (total + _PRIOR_WEIGHT)
    return estimate


def labelled_samples(
    docs: DataFrame, sample_documents: int = 2_000, samples_per_class: int = 30_000
) -> DataFrame:
    """Generate synthetic training data for use when no labelled secrets are available.

    Random samples are hashes in common key encodings. Ordinary samples are words, numbers and
    identifiers in common naming styles, built from `CODE_WORDS` and the corpus vocabulary so that
    long words in the corpus's languages are not misclassified as keys. The vocabulary comes from
    at most `sample_documents` documents. The output is deterministic.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    word_pattern = F.lit(rf"(?<![{ALPHABET}])[A-Za-z][a-z]{{1,39}}(?![{ALPHABET}])")
    matches = F.explode(F.regexp_extract_all("text", word_pattern, 0))
    sampled = bounded_sample(texts, sample_documents, "doc_id")
    words = (
        sampled.select(matches.alias("word"))
        .select(F.lower("word").alias("word"))
        .distinct()
    )
    vocabulary = words.orderBy(F.xxhash64("word")).limit(samples_per_class * 2 // 3)

    seeds = docs.sparkSession.range(samples_per_class, numPartitions=1)
    code_words = seeds.filter("id % 3 = 0").select(
        _random_code_word(F.col("id"), 0).alias("word"), "id"
    )
    base_words = vocabulary.withColumn("id", F.xxhash64("word")).union(code_words)
    ordinary_samples = base_words.select(
        _random_identifier(F.col("word"), F.col("id")), F.lit(False)
    )
    random_samples = seeds.select(_random_string(F.col("id")), F.lit(True))
    return ordinary_samples.union(random_samples).toDF("sample", "is_random")


def _random_int(seed: Column, salt: int, upper_bound: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(upper_bound)).cast("int")


def _random_choice(seed: Column, salt: int, choices: list[Column]) -> Column:
    return F.get(F.array(*choices), _random_int(seed, salt, len(choices)))


def _random_code_word(seed: Column, salt: int) -> Column:
    words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    return F.get(words, _random_int(seed, salt, len(CODE_WORDS)))


def _random_identifier(word: Column, seed: Column) -> Column:
    digits = F.substring(
        F.abs(F.xxhash64(seed) % 10**18).cast("string"), 2, _random_int(seed, 1, 17) + 1
    )
    small_number = _random_int(seed, 2, 2100).cast("string")
    middle = _random_choice(
        seed, 3, [word, _random_code_word(seed, 4), _random_code_word(seed, 4)]
    )
    suffix = _random_choice(
        seed, 5, [_random_code_word(seed, 6), _random_code_word(seed, 6), small_number]
    )
    parts = [word, middle, suffix]
    styles = [
        word,
        F.initcap(word),
        F.upper(word),
        F.concat(word, middle),
        F.upper(F.concat(word, middle)),
        *(F.concat_ws(separator, *parts) for separator in "_-/"),
        F.upper(F.concat_ws("_", *parts)),
        F.concat_ws("-", *map(F.initcap, parts)),
        F.concat(*map(F.initcap, parts)),
        F.concat(word, F.initcap(middle), F.initcap(suffix)),
        F.concat(word, F.lit("_"), middle, F.lit("="), suffix),
        F.concat_ws("-", small_number, _random_int(seed, 7, 100), digits),
        F.repeat(
            _random_choice(seed, 8, [*map(F.lit, "+/_=-xX0"), F.left(word, F.lit(1))]),
            12,
        ),
    ]
    return _random_choice(seed, 9, styles)


def _random_string(seed: Column) -> Column:
    hexadecimal = F.sha2(seed.cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(hexadecimal)), r"\s", "")
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    encodings = [hexadecimal, F.upper(hexadecimal), base64, url_safe]
    encodings += [base62, F.upper(base62), F.lower(base62)]
    return F.left(_random_choice(seed, 0, encodings), 16 + _random_int(seed, 1, 49))
