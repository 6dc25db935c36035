"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is materialized to shared storage, so losing an executor recomputes at most one stage. Every stage
except the last preserves its input schema, including extra columns. Nulls in columns other than
`text` and `lang` pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tonelake.llm.bpe import BytePairCodec, encode_documents
from tonelake.llm.corpus import read_table, read_tokenizer
from tonelake.llm.decontamination import drop_contaminated
from tonelake.llm.jobs import BYTE_TOKENIZER
from tonelake.llm.language import LanguageModel, filter_by_language
from tonelake.llm.randomness import RandomnessModel, labelled_samples
from tonelake.llm.secret_scan import SecretScanner, mask_secrets
from tonelake.llm.simhash import drop_near_duplicates
from tonelake.storage.scratch import stage


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train on the language labels; drop texts that are null, unrecognised or have no letters."""
    return filter_by_language(docs, LanguageModel.train(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and random-looking tokens, leaving other text and nulls unchanged."""
    return mask_secrets(
        docs, SecretScanner(RandomnessModel.train(labelled_samples(docs)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode documents as token ids (empty for null text) and flag lossless round trips."""
    return encode_documents(docs, BytePairCodec(read_tokenizer(spark, BYTE_TOKENIZER)))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs
