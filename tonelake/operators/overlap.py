"""Exact top-k Jaccard similarity search for every set.

Counting co-occurring sets is cheap for a low-degree (narrow) member, but the cost grows
quadratically for a high-degree (broad) one, such as a venue that plays the whole catalogue. Pairs
are therefore enumerated only for narrow members, at a bounded cost each. Broad members still count
in full: similarity bounds select the few pairs they can affect, and they are looked up only for
those pairs.

Set IDs are assigned by size, then name. Of two sets with the same overlap with a third, the one
with the lower ID is therefore always the better match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.functions.numbers import ceil_div, fingerprint
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import number_rows, top_per_group, union_all
from tonelake.operators.sequences import Running, Sequences
from tonelake.session import task_count
from tonelake.storage.scratch import materialize, stage

NARROW_LIMIT = 1_000
_DEGREE_SLICE = 16
_GROUP_SIZE = 500
_BUCKETS_PER_MATCH = 4
_PAIR_COLUMNS = ["id", "size", "other_id", "other_size"]


def top_overlaps(
    memberships: DataFrame,
    set_col: str,
    member_col: str,
    count: int,
    narrow_limit: int = NARROW_LIMIT,
) -> DataFrame:
    """Return the top `count` matches for each set.

    `memberships` must have distinct, non-null rows of `set_col` and `member_col`, and is read
    several times. Returns `set_col`, `match_rank`, `other`, `shared` and `jaccard`. Matches are
    ordered by Jaccard similarity, then shared members, then name. The result does not depend on
    `narrow_limit`, the maximum number of sets that a narrow member can belong to.
    """
    edges = memberships.select(
        F.col(set_col).alias("name"), F.col(member_col).alias("member")
    )
    sizes = edges.groupBy("name").agg(F.count("*").alias("size"))
    sets = number_rows(sizes, ["size", "name"], "id")
    degrees = edges.groupBy("member").agg(F.count("*").alias("degree"))
    edges = materialize(
        skew_safe_join(skew_safe_join(edges, sets, ["name"]), degrees, ["member"]).drop(
            "name"
        )
    )

    narrow_overlaps = _count_narrow_overlaps(
        edges.filter(F.col("degree") <= narrow_limit), count
    )
    broad_edges = edges.filter(F.col("degree") > narrow_limit)
    if broad_edges.isEmpty():
        pairs = _symmetrize_pairs(narrow_overlaps)
    else:
        broad_edges = stage(broad_edges)
        pairs = _add_broad_overlaps(
            _candidate_pairs(
                _symmetrize_pairs(stage(narrow_overlaps)), broad_edges, count
            ),
            broad_edges,
        )

    matches = _top_matches(pairs, F.col("shared"), count)
    named = skew_safe_join(matches, sets.select("id", "name"), ["id"])
    named = skew_safe_join(
        named, sets.select("id", "name").toDF("other_id", "other"), ["other_id"]
    )
    return named.select(
        F.col("name").alias(set_col), "match_rank", "other", "shared", "jaccard"
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("other_size") - overlap)


def _top_matches(pairs: DataFrame, overlap: Column, count: int) -> DataFrame:
    scored = pairs.withColumns({"jaccard": _jaccard(overlap), "_overlap": overlap})
    order = [F.desc("jaccard"), F.desc("_overlap"), "other_id"]
    return top_per_group(scored, ["id"], order, count, "match_rank")


def _with_other_prefix(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.select(
        "member", *(F.col(c).alias(f"other_{c}") for c in ("id", "size", *extra_cols))
    )


def _count_narrow_overlaps(narrow_edges: DataFrame, count: int) -> DataFrame:
    """Count the `shared` narrow members of each unordered pair that could be a top match.

    A first pass, over only the sets that are close in size within each member's list, gives each
    set a lower bound. Jaccard similarity cannot exceed the size ratio, so a pair whose ratio is
    below both lower bounds is pruned before the explode.
    """

    def passes_size_filter(other: Column) -> Column:
        return F.col("first.size") / other["size"] >= F.least(
            "first.floor", other["floor"]
        )

    neighbor_pairs = _count_pairs(narrow_edges, _following_sets(F.lit(count)))
    with_bounds = skew_safe_join(
        narrow_edges,
        _similarity_lower_bounds(_symmetrize_pairs(neighbor_pairs), count),
        ["id"],
    )
    return _count_pairs(
        with_bounds, F.filter(_following_sets(F.size("sets")), passes_size_filter)
    )


def _following_sets(length: Column) -> Column:
    return F.slice("sets", F.col("place") + 2, length)


def _count_pairs(edges: DataFrame, other_sets: Column) -> DataFrame:
    """Count co-occurrences, pairing each `first` in a member's sorted `sets` with `other_sets`."""
    partitioned = edges.drop("degree").repartition(
        task_count(edges.sparkSession), "member"
    )
    set_struct = F.struct(
        "id", *(name for name in partitioned.columns if name not in ("id", "member"))
    )
    inverted_index = partitioned.groupBy("member").agg(
        F.sort_array(F.collect_list(set_struct)).alias("sets")
    )
    exploded = inverted_index.select(
        "sets", F.posexplode("sets").alias("place", "first")
    )
    pairs = exploded.select("first", F.explode(other_sets).alias("other"))
    flattened = pairs.select("first.id", "first.size", "other.id", "other.size").toDF(
        *_PAIR_COLUMNS
    )
    return flattened.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    duplicated = pairs.withColumn("is_mirrored", F.explode(F.lit([False, True])))
    swapped_cols = {
        name: F.when(F.col("is_mirrored"), F.col(opposite)).otherwise(F.col(name))
        for name, opposite in zip(_PAIR_COLUMNS, _PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2])
    }
    return duplicated.withColumns(swapped_cols).drop("is_mirrored")


def _candidate_pairs(
    narrow_overlaps: DataFrame, broad_edges: DataFrame, count: int
) -> DataFrame:
    """Return every pair that could be a top match once its broad members are counted.

    The known pairs give each set a `floor`, a lower bound on the similarity of its lowest-ranked
    match. A pair is a candidate if it would reach that bound with the maximum possible overlap in
    broad members.
    """
    # Among sets that share only a single broad member with a set, the smallest match it best.
    smallest_sets = _with_other_prefix(
        top_per_group(broad_edges, ["member"], ["id"], count + 1, "place")
    )
    seed_pairs = skew_safe_join(broad_edges, smallest_sets, ["member"]).filter(
        F.col("id") != F.col("other_id")
    )
    known_pairs = narrow_overlaps.unionByName(
        seed_pairs.select(*_PAIR_COLUMNS, F.lit(0).alias("shared"))
    )
    broad_counts = broad_edges.groupBy("id").agg(F.count("*").alias("broad"))
    bounds = stage(
        _similarity_lower_bounds(known_pairs, count)
        .join(broad_counts, "id", "left")
        .fillna({"broad": 0})
    )

    other_bounds = bounds.select("id", "broad").toDF("other_id", "other_broad")
    with_bounds = known_pairs.join(bounds, "id").join(other_bounds, "other_id")
    max_overlap = F.col("shared") + F.least("broad", "other_broad")
    candidates = with_bounds.filter(_jaccard(max_overlap) >= F.col("floor")).select(
        *_PAIR_COLUMNS, "shared"
    )
    broad_only = _broad_only_candidates(
        broad_edges, bounds.select("id", "floor"), count
    )
    overlap = F.zeroifnull(F.max("shared")).alias("shared")
    return materialize(
        union_all([candidates, broad_only]).groupBy(*_PAIR_COLUMNS).agg(overlap)
    )


def _similarity_lower_bounds(known_pairs: DataFrame, count: int) -> DataFrame:
    """Return a lower bound on the similarity of each set's top `count` matches.

    The bound is 0 if too few matches are known. Matches are split into a few buckets and only the
    bucket maxima are ranked, which takes an aggregation instead of a sort of all pairs.
    """
    bucket = F.pmod("other_id", F.lit(_BUCKETS_PER_MATCH * count))
    min_jaccard = _jaccard(F.greatest("shared", F.lit(1)))
    bucket_maxima = known_pairs.groupBy("id", bucket).agg(
        F.max(min_jaccard).alias("best")
    )
    sorted_scores = F.sort_array(F.collect_list("best"), asc=False)
    return bucket_maxima.groupBy("id").agg(
        F.zeroifnull(F.get(sorted_scores, count - 1)).alias("floor")
    )


def _broad_only_candidates(
    broad_edges: DataFrame, lower_bounds: DataFrame, count: int
) -> DataFrame:
    """Find candidate pairs that share multiple broad members and no narrow ones.

    Such a pair is found through its lowest-degree shared member, so its overlap lies in each set's
    suffix (`tail`): the members of at least that degree. Sets with the same suffix rank by ID
    alone, so only the first few of them can be a top match for any set.
    """

    def xor(left: Column, right: Column) -> Column:
        return F.zeroifnull(left).bitwiseXOR(right)

    measures = {"tail": Running.sum(F.lit(1))} | {
        f"hash{seed}": Running(fingerprint("member", seed=seed), F.bit_xor, xor)
        for seed in (0, 1)
    }
    by_degree = Sequences.in_slices(broad_edges, ["id"], "degree", _DEGREE_SLICE)
    suffixes = by_degree.with_running(measures, descending=True).filter(
        F.col("tail") >= 2
    )
    probes = skew_safe_join(suffixes, lower_bounds, ["id"]).filter(
        F.col("tail") / F.col("size") >= F.col("floor")
    )
    targets = top_per_group(suffixes, ["member", *measures], ["id"], count + 1, "place")

    # Salt each member's probes into groups of bounded size and replicate the targets to each group.
    probes = probes.withColumn(
        "team", F.pmod(F.xxhash64("id"), ceil_div("degree", _GROUP_SIZE))
    )
    salts = F.explode(F.sequence(F.lit(0), ceil_div("other_degree", _GROUP_SIZE) - 1))
    targets = _with_other_prefix(targets, "tail", "degree").withColumn("team", salts)
    joined = probes.join(targets.hint("merge"), ["member", "team"])
    can_reach_bound = _jaccard(F.least("tail", "other_tail")) >= F.col("floor")
    return joined.filter((F.col("id") != F.col("other_id")) & can_reach_bound).select(
        *_PAIR_COLUMNS
    )


def _add_broad_overlaps(candidates: DataFrame, broad_edges: DataFrame) -> DataFrame:
    """Add to `shared` the number of the smaller set's broad members found in the larger set."""
    pair_keys = {"low": F.least("id", "other_id"), "high": F.greatest("id", "other_id")}
    pairs = candidates.withColumns(pair_keys)
    members = broad_edges.select("id", "member")
    low_members = skew_safe_join(
        pairs.select(*pair_keys).distinct(), members.toDF("low", "member"), ["low"]
    )
    shared_members = skew_safe_join(
        low_members, members.toDF("high", "member"), ["high", "member"], "semi"
    )
    broad_overlaps = shared_members.groupBy(*pair_keys).agg(F.count("*").alias("extra"))
    overlap = F.col("shared") + F.zeroifnull("extra")
    return pairs.join(broad_overlaps, list(pair_keys), "left").select(
        *_PAIR_COLUMNS, overlap.alias("shared")
    )
