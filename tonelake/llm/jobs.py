"""Jobs that run each operator with production parameters on the full corpus in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.llm.bpe import BytePairCodec, audit_round_trip
from tonelake.llm.corpus import read_table, read_tokenizer
from tonelake.llm.decontamination import contamination_report
from tonelake.llm.fingerprints import fingerprint_to_hex
from tonelake.llm.language import LanguageModel
from tonelake.llm.randomness import RandomnessModel, labelled_samples
from tonelake.llm.repeats import remove_repeats
from tonelake.llm.secret_scan import PATTERN_KINDS, SecretScanner, scan_secrets
from tonelake.llm.simhash import near_duplicate_groups
from tonelake.llm.token_table import TextEncoder, TokenTable, ids_crc32
from tonelake.storage.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its near-duplicate group's minimum id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        fingerprint_to_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, and hash the rest."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.train(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with a summary of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, SecretScanner(RandomnessModel.train(labelled_samples(docs)))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage and how many items it overlaps."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contamination_report(*tables)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as a token table, then read back each document's offset and checksum."""
    table = TokenTable(spark, output or scratch_path(spark, "tokens"))
    encoder = TextEncoder(read_tokenizer(spark, WORD_TOKENIZER), by_word=True)
    table.write(read_table(spark, data_dir, "documents"), encoder, end_id=1)
    checksum = ids_crc32(spark, F.col("token_ids")).alias("ids_crc32")
    return table.read().select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    codec = BytePairCodec(read_tokenizer(spark, BYTE_TOKENIZER))
    return audit_round_trip(read_table(spark, data_dir, "documents"), codec)
