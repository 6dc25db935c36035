"""Weighted SimHash fingerprinting and near-duplicate search using only DataFrame operations.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.llm.corpus import DOC_KEY, doc_key_columns, sanitize_text
from tonelake.operators.joins import skew_safe_join
from tonelake.storage.scratch import stage

FINGERPRINT_BITS = 64
MAX_WEIGHT = 32


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Compute a 64-bit SimHash `fingerprint` for each document key, based only on its text.

    Words are lowercased runs of letters and digits, and the features are word bigrams. Each bigram
    occurrence adds its weight to the bits set in its hash and subtracts it from the others. The
    weight is its byte length, capped at `MAX_WEIGHT`, since long bigrams are rarer and more
    informative. A bit is set if its sum is positive, so a null text or one without words has
    fingerprint 0. Duplicate rows produce one row, null ids are kept, and other columns are
    ignored. Texts are never truncated, and an empty input produces no rows.
    """
    words = F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    bigrams = docs.select(*doc_key_columns(), words.alias("word")).select(
        *DOC_KEY, F.inline_outer(F.arrays_zip("word", next_words))
    )
    length = F.zeroifnull(F.octet_length("word")) + F.zeroifnull(F.octet_length("next"))
    weight = F.least(length, F.lit(MAX_WEIGHT)).alias("weight")
    features = bigrams.select(
        *DOC_KEY, F.xxhash64("word", "next").alias("hash"), weight
    )

    bit_sums = [
        f"sum((shiftright(hash, {bit}) & 1) * weight) as for_{bit}"
        for bit in range(FINGERPRINT_BITS)
    ]
    totals = features.groupBy(*DOC_KEY).agg(
        F.sum("weight").alias("total"), *map(F.expr, bit_sums)
    )
    bits = (
        f"if(2 * for_{bit} > total, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return totals.select(*DOC_KEY, F.expr(" | ".join(bits)).alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; unrelated texts score about 0.5."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 2,
    chunk_size: int = 1_024,
) -> DataFrame:
    """Find each distinct `fingerprint`'s neighbours within a Hamming radius, as `near` arrays.

    Each neighbour appears in exactly one of a fingerprint's arrays, as a struct of `fingerprint`
    and its row count, `rows`. The bits are split into `radius + key_blocks` blocks, so neighbours
    match in at least `key_blocks` of them; each combination of that many blocks is the key of one
    hash table. More key blocks mean more tables and smaller buckets. Buckets are split into chunks
    of about `chunk_size` and probed separately, so a dense cluster neither overloads a single task
    nor blows up the join.
    """
    counts = (
        fingerprints.groupBy("fingerprint").agg(F.count("*").alias("rows")).dropna()
    )
    tables = _table_masks(radius, key_blocks)
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(key_mask) for key_mask, _ in tables)
    )
    bucket_cols = ["table", "key"]
    entries = counts.select("*", F.posexplode(keys).alias(*bucket_cols))
    sizes = entries.groupBy(*bucket_cols).count().filter("count > 1")
    chunk_counts = sizes.select(
        *bucket_cols, F.ceil(F.col("count") / chunk_size).alias("chunks")
    )
    collisions = stage(skew_safe_join(entries, chunk_counts, bucket_cols))

    chunks = collisions.groupBy(
        *bucket_cols, F.pmod(F.xxhash64("fingerprint"), "chunks").alias("chunk")
    )
    members = chunks.agg(
        F.collect_list(F.struct("fingerprint", "rows")).alias("members")
    )
    skipped_masks_by_table = F.array(
        *(F.lit(masks).cast("array<bigint>") for _, masks in tables)
    )
    probes = collisions.select(
        *bucket_cols,
        "fingerprint",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
    )

    def is_first_match(member: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        no_earlier_match = (
            diff_bits.bitwiseAND(F.col("skipped")[n]) != 0 for n in range(radius)
        )
        return reduce(and_, no_earlier_match, F.bit_count(diff_bits).between(1, radius))

    skipped_masks = skipped_masks_by_table[F.col("table")]
    candidates = probes.join(members, [*bucket_cols, "chunk"]).withColumn(
        "skipped", skipped_masks
    )
    return candidates.select(
        "fingerprint", F.filter("members", is_first_match).alias("near")
    )


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Count the other rows within the radius of each distinct `fingerprint`, as `n_near`."""
    total = F.aggregate("near", F.lit(0).cast("bigint"), lambda acc, x: acc + x["rows"])
    near_matches = near_fingerprints(fingerprints, radius).select(
        "fingerprint", total.alias("rows")
    )
    exact_matches = fingerprints.select("fingerprint", F.lit(1)).dropna()
    return (
        near_matches.union(exact_matches)
        .groupBy("fingerprint")
        .agg((F.sum("rows") - 1).alias("n_near"))
    )


def _table_masks(radius: int, key_blocks: int) -> list[tuple[int, list[int]]]:
    """Return each hash table's key mask and `radius` masks for the blocks its key skips.

    A pair that matches in a skipped block was already found in an earlier table. The list is
    padded with all-ones masks.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError(
            "a radius of 0 or more and at least one key block must fit in 64 bits"
        )
    bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks[-1] -= 1 << FINGERPRINT_BITS
    tables = []
    for selected in combinations(range(n_blocks), key_blocks):
        skipped = [
            masks[block] for block in range(selected[-1]) if block not in selected
        ]
        tables.append(
            (
                sum(masks[block] for block in selected),
                skipped + [-1] * (radius - len(skipped)),
            )
        )
    return tables
