"""Corpus table readers, document keys, and helpers for filtering and sampling."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName
from tonelake.functions.text import decode_utf8
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import top_per_group
from tonelake.storage.filesystem import FileSystem

# IDs may be null or duplicated, so results are joined back on both the ID and the text hash.
DOC_KEY = ["doc_id", "text_hash"]
# At 16 bytes per key, this is 32 MB of data.
MAX_BROADCAST_KEYS = 2_000_000

_ROWS_PER_SAMPLE_BUCKET = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages` or `benchmark` from the file or directory `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as a JSON string, resolving bare file names in `$TOKENIZER_DIR`."""
    if "/" not in path:
        path = f"{os.environ['TOKENIZER_DIR']}/{path}"
    return (
        FileSystem(spark).read_text(path)
        if ":/" in path
        else Path(path).read_text("utf-8")
    )


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(decode_utf8(text), F.lit(""))


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key_columns() -> list[Column]:
    """Return the column expressions for `DOC_KEY`."""
    return [doc_id(), F.xxhash64(sanitize_text()).alias("text_hash")]


def pack_documents(docs_df: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a `row` struct to avoid name collisions."""
    return docs_df.select(*doc_key_columns(), F.struct("*").alias("row"))


def exclude_documents(
    docs_df: DataFrame,
    excluded_df: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Anti-join documents against a materialized table of document keys, keeping all columns.

    Up to `max_broadcast_keys` keys are broadcast to avoid shuffling the text. Larger tables fall
    back to a shuffle join with the same result.
    """
    keys_df = excluded_df.select(*DOC_KEY)
    if keys_df.count() <= max_broadcast_keys:
        keys_df = F.broadcast(keys_df)
    return skew_safe_join(pack_documents(docs_df), keys_df, DOC_KEY, "anti").select(
        "row.*"
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `keys`, so the result is stable across retries.

    A hash filter first downsamples to slightly more than `max_rows`. The rows are then hashed into
    buckets, each capped at an equal share, so no single task processes the whole sample.
    """
    key_hash = F.xxhash64(*keys)
    n_buckets = 1 + max_rows // _ROWS_PER_SAMPLE_BUCKET
    sampled_df = df.filter(F.pmod(key_hash, F.lit(max(1, df.count() // max_rows))) == 0)
    bucketed_df = sampled_df.withColumn(
        "_lane", F.pmod(F.xxhash64(key_hash), F.lit(n_buckets))
    )
    return top_per_group(
        bucketed_df, ["_lane"], [key_hash], max_rows // n_buckets, "_rank"
    ).drop("_lane", "_rank")
