"""Set similarity self-join using MinHash LSH, with exact verification of candidate pairs.

Identical sets are first deduplicated to one representative. A large group of identical accounts is
therefore hashed and verified once, and is expanded into pairs only in the final result.

Dissimilar sets also collide in a band by chance, and these false positives grow quadratically with
the number of sets. A sketch of a few bits per item prunes them in the bucket join, before any pair
is shuffled. It never prunes a pair that meets the threshold.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.functions.numbers import ceil_div, fingerprint
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.sequences import Running, Sequences
from tonelake.session import task_count
from tonelake.storage.scratch import materialize, stage

HASHES_PER_BAND = 5
TILE_ROWS = 1_000
_GATHER_LIMIT = 100_000
_BANDS_PER_ROW = 7
_ITEMS_PER_WORD = 16
_MAX_WORDS = 1_024


def required_bands(threshold: float, miss_rate: float) -> int:
    """Return the bands needed for a false negative rate of at most `miss_rate` at the threshold."""
    band_miss_rate = 1 - threshold**HASHES_PER_BAND
    return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1


def find_similar_sets(
    items: DataFrame, threshold: float, min_size: int = 1, miss_rate: float = 0.02
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    `items` has an `owner` and a 64-bit `item`. Returns `left` < `right` with their exact `shared`
    and `jaccard`. Identical sets are never missed, and the false negative rate drops quickly above
    the threshold.
    """
    items = stage(items.select("owner", "item").distinct())
    owners = stage(_with_representative(items, min_size))
    representatives = owners.filter(F.col("owner") == F.col("kind")).select(
        "owner", "size"
    )
    matches = _verify_candidates(
        _candidate_pairs(items, representatives, threshold, miss_rate), items, threshold
    )

    owner_lookup = owners.select("kind", "owner")
    for side in ("left", "right"):
        matches = skew_safe_join(
            matches, owner_lookup.toDF(side, f"{side}_owner"), [side]
        ).hint("rebalance")
    similar_pairs = matches.select(
        F.least("left_owner", "right_owner").alias("left"),
        F.greatest("left_owner", "right_owner").alias("right"),
        "shared",
        "jaccard",
    )
    identical_pairs = pairs_within_buckets(
        owners.select(F.col("kind").alias("bucket"), "owner", "size")
    )
    return similar_pairs.union(
        identical_pairs.select("left", "right", "left_size", F.lit(1.0))
    )


def pairs_within_buckets(
    entries: DataFrame,
    tile_rows: int = TILE_ROWS,
    keep: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return pairs of owners `left` < `right` that share a `bucket`, each with its `size`.

    The self-join of a hot bucket is split into independent tiles of about `tile_rows` by
    `tile_rows`, so no task processes the whole bucket. `keep` is a predicate on two entries, each
    a struct of all columns except the bucket.
    """
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    tile_counts = bucket_sizes.select(
        "bucket", ceil_div("count", tile_rows).alias("tiles")
    )
    tile_id = F.pmod(F.xxhash64("owner"), F.col("tiles"))
    tiled = skew_safe_join(entries, tile_counts, ["bucket"]).withColumn("tile", tile_id)

    later_tiles = F.explode(F.sequence("tile", F.col("tiles") - 1))
    earlier_tiles = F.explode(F.sequence(F.lit(0), "tile"))
    join_keys = ["bucket", "row", "column"]
    entry = F.struct(*entries.drop("bucket").columns)
    multi_tile = tiled.filter(F.col("tiles") > 1)
    row_entries = multi_tile.select("bucket", "tile", later_tiles, entry)
    column_entries = multi_tile.select("bucket", earlier_tiles, "tile", entry)
    # Most buckets fit in one tile, where both join sides are identical and reuse one shuffle.
    single_tile = tiled.filter(F.col("tiles") == 1).select(
        "bucket", "tile", "tile", entry
    )

    def join_tiles(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.toDF(*join_keys, "a").join(
            b.toDF(*join_keys, "b").hint("merge"), join_keys
        )

    joined = join_tiles(row_entries, column_entries).union(
        join_tiles(single_tile, single_tile)
    )
    deduplicated = joined.filter(
        (F.col("row") < F.col("column")) | (F.col("a.owner") < F.col("b.owner"))
    )
    if keep:
        deduplicated = deduplicated.filter(keep(F.col("a"), F.col("b")))
    left = F.least("a", "b")
    right = F.greatest("a", "b")
    pairs = deduplicated.select(
        left["owner"], left["size"], right["owner"], right["size"]
    )
    return pairs.toDF("left", "left_size", "right", "right_size")


def split_hot_buckets(
    entries: DataFrame, items: DataFrame, threshold: float, crowd_size: int = TILE_ROWS
) -> DataFrame:
    """Split hot buckets by their owners' rarest items (prefix filtering) if that gives fewer pairs.

    A few popular items can put many otherwise different sets in one bucket. Sets that meet the
    threshold share at least that fraction of their items, so at least that fraction of each set is
    no rarer than their rarest shared item. Splitting by such items never loses a similar pair.
    """
    hot_buckets = entries.groupBy("bucket").agg(F.count("*").alias("crowd"))
    hot_buckets = hot_buckets.filter(F.col("crowd") > crowd_size)
    if hot_buckets.isEmpty():
        return entries
    hot_entries = materialize(skew_safe_join(entries, hot_buckets, ["bucket"]))

    owner_items = skew_safe_join(
        items, hot_entries.select("owner", "size").distinct(), ["owner"]
    )
    owner_items = materialize(
        skew_safe_join(owner_items, items.groupBy("item").count(), ["item"])
    )
    by_frequency = Sequences.in_slices(owner_items, ["owner"], "count", width=1)
    ranked = by_frequency.with_running(
        {"as_common": Running.sum(F.lit(1))}, descending=True
    )
    prefix_items = ranked.filter(
        F.col("as_common") / F.col("size") >= threshold
    ).select("owner", "item")

    prefix_entries = materialize(skew_safe_join(prefix_items, hot_entries, ["owner"]))
    sub_buckets = (
        prefix_entries.groupBy("bucket", "crowd", "item")
        .count()
        .groupBy("bucket", "crowd")
    )
    buckets_to_split = sub_buckets.agg(F.sum(F.pow("count", 2)).alias("work")).filter(
        "work < pow(crowd, 2)"
    )
    buckets_to_split = materialize(buckets_to_split.select("bucket"))
    rebucketed = skew_safe_join(prefix_entries, buckets_to_split, ["bucket"], "semi")
    rebucketed = rebucketed.withColumn("bucket", F.xxhash64("bucket", "item")).select(
        entries.columns
    )
    return skew_safe_join(entries, buckets_to_split, ["bucket"], "anti").unionByName(
        rebucketed
    )


def _with_representative(items: DataFrame, min_size: int) -> DataFrame:
    """Return each `owner` with at least `min_size` items, along with its `size` and `kind`.

    `kind` is the representative: the minimum owner among those with an identical set.
    """
    digests = [
        F.bit_xor(fingerprint("item", seed=seed)).alias(f"digest{seed}")
        for seed in (0, 1)
    ]
    sets = items.groupBy("owner").agg(F.count("*").alias("size"), *digests)
    sets = sets.filter(F.col("size") >= min_size)
    dedup_keys = ["size", "digest0", "digest1"]
    representatives = sets.groupBy(*dedup_keys).agg(F.min("owner").alias("kind"))
    return skew_safe_join(sets, representatives, dedup_keys).select(
        "owner", "size", "kind"
    )


def _candidate_pairs(
    items: DataFrame, representatives: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return pairs of representatives that share an LSH bucket and pass size and sketch filters."""
    owner_items = skew_safe_join(items, representatives, ["owner"])
    buckets = stage(_lsh_buckets(owner_items, required_bands(threshold, miss_rate)))
    shared_buckets = stage(
        buckets.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    entries = skew_safe_join(
        skew_safe_join(buckets, shared_buckets, ["bucket"], "semi"),
        _build_sketches(owner_items),
        ["owner"],
    )

    def may_match(a: Column, b: Column) -> Column:
        size_ratio = F.least(a["size"], b["size"]) / F.greatest(a["size"], b["size"])
        return (size_ratio >= threshold) & (_jaccard_upper_bound(a, b) >= threshold)

    pairs = pairs_within_buckets(
        split_hot_buckets(materialize(entries), items, threshold), keep=may_match
    )
    return materialize(pairs.distinct())


def _lsh_buckets(owner_items: DataFrame, n_bands: int) -> DataFrame:
    """Compute the LSH `bucket` of each `owner` in every band.

    A set spread across partitions shuffles partial MinHash values from each of them. Repartitioning
    by owner first avoids that, but is skipped for sets much larger than their partial aggregates.
    """
    batch_starts = F.explode(
        F.sequence(F.lit(1), F.lit(n_bands), F.lit(_BANDS_PER_ROW))
    )

    def hash_band(band: Column) -> Column:
        min_hashes = [
            F.min(F.xxhash64("item", band, F.lit(row)))
            for row in range(HASHES_PER_BAND)
        ]
        return F.xxhash64(*min_hashes)

    def assign_buckets(df: DataFrame) -> DataFrame:
        band_hashes = F.array(
            *(hash_band(F.col("first") + offset) for offset in range(_BANDS_PER_ROW))
        )
        batches = df.withColumn("first", batch_starts).groupBy("owner", "size", "first")
        bucket = F.explode(F.slice("run", 1, n_bands + 1 - F.col("first")))
        return batches.agg(band_hashes.alias("run")).select(
            "owner", "size", bucket.alias("bucket")
        )

    is_large = F.col("size") > _GATHER_LIMIT
    small_sets = owner_items.filter(~is_large).repartition(
        task_count(owner_items.sparkSession), "owner"
    )
    return assign_buckets(small_sets).union(
        assign_buckets(owner_items.filter(is_large))
    )


def _build_sketches(owner_items: DataFrame) -> DataFrame:
    """Build a bitmap `sketch` per `owner`: 64-bit words in which each item toggles one bit.

    The number of words is a power of two that scales with the size of the set.
    """
    log2_width = F.ceil(F.log2(ceil_div("size", _ITEMS_PER_WORD)))
    width = F.least(F.pow(2, log2_width), F.lit(_MAX_WORDS)).cast("int")
    word_index = F.pmod(fingerprint("item", seed=0), "width").cast("int").alias("word")
    bit_index = F.pmod(fingerprint("item", seed=1), F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    by_word = owner_items.withColumn("width", width).groupBy(
        "owner", "width", word_index
    )
    by_owner = by_word.agg(F.bit_xor(bit_mask).alias("bits")).groupBy("owner", "width")
    sparse_sketches = by_owner.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    word_indices = F.sequence(F.lit(0), F.col("width") - 1)
    sketch = F.transform(word_indices, lambda i: F.zeroifnull(F.col("words")[i]))
    return sparse_sketches.select("owner", sketch.alias("sketch"))


def _jaccard_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the Jaccard similarity of two sets from their `size` and `sketch`.

    Once the wider sketch is XOR-folded to the width of the other, shared items toggle the same bits
    in both. The Hamming distance is thus a lower bound on the size of the symmetric difference.
    """
    width = F.least(F.size(a["sketch"]), F.size(b["sketch"]))
    total_size = a["size"] + b["size"]

    def xor_fold(sketch: Column, word_index: Column) -> Column:
        indices = F.sequence(word_index, F.size(sketch) - 1, width)
        zero = F.lit(0).cast("long")
        return F.aggregate(indices, zero, lambda acc, i: acc.bitwiseXOR(sketch[i]))

    def hamming_distance(word_index: Column) -> Column:
        return F.bit_count(
            xor_fold(a["sketch"], word_index).bitwiseXOR(
                xor_fold(b["sketch"], word_index)
            )
        )

    return F.aggregate(
        F.sequence(F.lit(0), width - 1),
        F.lit(0),
        lambda acc, i: acc + hamming_distance(i),
        lambda distance: (total_size - distance) / (total_size + distance),
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold.

    Shared items are counted with joins, so no set has to fit in a single row.
    """
    candidate_owners = candidates.select(
        F.explode(F.array("left", "right")).alias("owner")
    )
    items = skew_safe_join(items, stage(candidate_owners.distinct()), ["owner"], "semi")
    left_items = skew_safe_join(candidates, items.toDF("left", "item"), ["left"])
    shared_items = skew_safe_join(
        left_items, items.toDF("right", "item"), ["right", "item"], "semi"
    )
    overlaps = shared_items.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    jaccard = F.col("shared") / (
        F.col("left_size") + F.col("right_size") - F.col("shared")
    )
    return overlaps.withColumn("jaccard", jaccard).filter(F.col("jaccard") >= threshold)
