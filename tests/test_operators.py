"""Check the skew-safe operators against standard window functions and brute-force results."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, physical_plan, rows
from tonelake.operators import overlap, sequences, walks
from tonelake.operators.components import component_roots
from tonelake.operators.joins import prefilter_by_keys, skew_safe_join, find_new_rows
from tonelake.operators.minhash import (
    pairs_within_buckets,
    find_similar_sets,
    split_hot_buckets,
)
from tonelake.operators.overlap import top_overlaps
from tonelake.operators.rows import deduplicate_with_counts, number_rows
from tonelake.operators.sequences import Running, Sequences, exact_medians, merge_spans
from tonelake.operators.walks import page_rank, reach_probability
from tonelake.session import session_defaults, task_count


@pytest.fixture(scope="module")
def series(spark):
    """Build rows for one hot key and a few small keys, with ties, negative positions and nulls."""
    rng = random.Random(3)
    positions = {
        (rng.choice("aaaabc"), rng.randint(-60, 200), rng.randrange(3))
        for _ in range(300)
    }
    records = [
        (*position, rng.choice([None, *range(-5, 9)])) for position in sorted(positions)
    ]
    schema = "key string, at bigint, tie int, value bigint"
    return spark.createDataFrame([*records, ("lone", 0, 0, None)], schema)


@pytest.fixture(params=[1, 7, 1000, "whole keys", "even ranges"])
def in_order(request, monkeypatch):
    """Order rows by `at`, using fixed-width slices or size-based splits of duplicated input."""
    if request.param == "even ranges":
        monkeypatch.setattr(sequences, "CROWDED_ROWS", 0)
        monkeypatch.setattr(sequences, "MIN_RANGE_ROWS", 1)
    if isinstance(request.param, str):
        return lambda df: Sequences.of(df.union(df), "key", "at")
    return lambda df: Sequences.in_slices(df, ["key"], "at", request.param)


def assert_matches_lead_lag(ordered: Sequences, df) -> None:
    window = Window.partitionBy("key").orderBy(*ordered.order)
    for operator, window_fn in (
        (ordered.with_next, F.lead),
        (ordered.with_previous, F.lag),
    ):
        expected = df.select("*", window_fn(F.struct(*ordered.order)).over(window))
        assert Counter(operator().collect()) == Counter(expected.collect())


def test_lead_lag_is_independent_of_slicing(series, in_order):
    without_ties = series.withColumn("at", F.expr("at * 3 + tie"))
    assert_matches_lead_lag(in_order(without_ties), without_ties)


@pytest.mark.parametrize("crowded_rows", [0, 100, 1000])
def test_lead_lag_respects_tie_breaker_across_slices(series, monkeypatch, crowded_rows):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", crowded_rows)
    monkeypatch.setattr(sequences, "MIN_RANGE_ROWS", 1)
    assert_matches_lead_lag(Sequences.of(series, "key", "at", "tie"), series)


@pytest.mark.parametrize(
    ("descending", "strict"), [(False, False), (True, False), (True, True)]
)
def test_running_aggregates_are_independent_of_slicing(
    series, in_order, descending, strict
):
    window = Window.partitionBy("key").orderBy(F.desc("at") if descending else "at")
    window = window.rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    expected = series.select("*", *(f("value").over(window) for f in (F.max, F.min)))
    expected = expected.withColumn("total", F.zeroifnull(F.sum("value").over(window)))
    measures = {
        "a": Running.max("value"),
        "b": Running.min("value"),
        "c": Running.sum("value"),
    }
    assert_same_rows(
        in_order(series).with_running(measures, descending, strict), expected
    )


def test_merges_overlapping_spans_and_spans_within_max_gap(spark):
    spans = [
        (1, 0, 0),
        (1, 10, 10),
        (1, 21, 21),
        (1, 30, 100),
        (1, 50, 50),
        (1, 110, 111),
    ]
    spans_df = spark.createDataFrame(
        [*spans, (2, 5, 5)], "key int, start_ts bigint, end_ts bigint"
    )
    merged = merge_spans(spans_df.withColumn("n", F.lit(1)), ["key"], 10, "n")
    assert rows(merged) == [(1, 0, 10, 2), (1, 21, 111, 4), (2, 5, 5, 1)]


def test_medians_are_exact_for_odd_and_even_counts(spark):
    rng = random.Random(5)
    values_by_key = {
        key: [rng.randrange(12) ** 2 for _ in range(key)] for key in range(1, 30)
    }
    counts = [
        (key, *entry)
        for key in values_by_key
        for entry in Counter(values_by_key[key]).items()
    ]
    histogram = spark.createDataFrame(counts, "key int, value bigint, n bigint")
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        exact_medians(histogram, ["key"], "value", "n", slice_width=10), expected
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(spark.range(500), [F.desc("id")], "place")
    assert rows(numbered) == [(value, 500 - value) for value in range(500)]


def test_deduplication_compares_all_columns(spark):
    records = [(1, "x", None, 0.0), (1, "x", None, -0.0), (1, None, "x", 0.0)]
    records += [(2, "", "", float("nan"))] * 3
    events = spark.createDataFrame(records, "id int, a string, b string, c double")
    assert rows(deduplicate_with_counts(events, "id")) == [(1, 1), (1, 2), (2, 3)]


def test_joins_are_null_safe(spark):
    incoming = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    existing = spark.createDataFrame(
        [(1, "one"), (None, "nil"), (3, "x")], "key int, name string"
    )
    assert rows(skew_safe_join(incoming, existing, ["key"], "left")) == [
        (1, "one"),
        (2, None),
        (None, "nil"),
    ]
    assert rows(find_new_rows(incoming, existing, ["key"])) == [(2,)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_prefilter_broadcasts_keys_only_within_row_limit(spark, limit, is_broadcast):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = prefilter_by_keys(
            spark.range(1000), spark.range(998, 1001), ["id"], limit
        )
        assert ("Broadcast" in physical_plan(filtered)) == is_broadcast
        assert rows(filtered) == [(998,), (999,)]


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(11)
    chain = rng.sample(range(100), 100)
    hub_edges = [(399, spoke) for spoke in range(300, 399)]
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)
    ]
    edges = [
        *pairwise(chain),
        *pairwise(range(200, 240)),
        *hub_edges,
        *random_edges,
        (700, 700),
    ]
    labels = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert_same_rows(
        component_roots(spark.createDataFrame(edges, "a bigint, b bigint")), expected
    )


@pytest.mark.parametrize("hub_edges", [100, 1], ids=["no hubs", "split hubs"])
def test_page_rank_with_cycle_rank_sink_and_isolated_node(
    spark, monkeypatch, hub_edges
):
    monkeypatch.setattr("tonelake.operators.walks.MIN_TASK_EDGES", 1)
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (1, 3, 2),
        (3, 4, 1),
        (4, 3, 5),
        (5, 0, 1),
    ]
    graph = spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    expected = list(brute_force.page_rank(list(range(7)), edges).items())
    scores = page_rank(spark.range(7).toDF("node"), graph, hub_edges=hub_edges)
    assert_same_rows(scores, expected, tolerance=1e-7)


@pytest.mark.parametrize("goal", ["goal", "absent"])
def test_reach_probability(spark, goal):
    edges = [
        *[
            ("a", "b", 2),
            ("a", "a", 1),
            ("a", None, 5),
            ("b", "goal", 1),
            ("b", "a", 1),
        ],
        *[
            ("b", "trap", 2),
            ("trap", "trap", 1),
            ("trap", None, 1),
            ("goal", "trap", 1),
        ],
    ]
    transitions = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    expected = list(brute_force.reach_probability(edges, goal).items())
    assert_same_rows(reach_probability(transitions, goal), expected)


def test_reach_probability_converges_with_self_loops_cycles_and_absorbing_states(spark):
    edges = [
        *[("self", "self", 9_998), ("self", "goal", 1), ("self", None, 1)],
        *[
            ("ping", "pong", 9_998),
            ("ping", "goal", 1),
            ("ping", None, 1),
            ("pong", "ping", 1),
        ],
        *[("x", "y", 1), ("y", "z", 1), ("z", "x", 1), ("stuck", "stuck", 1)],
        *[("fork", target, 1) for target in ("x", "stuck", "nowhere", "goal")],
    ]
    transitions = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    expected = dict.fromkeys(["self", "ping", "pong"], 0.5) | {"fork": 0.25}
    expected |= dict.fromkeys(["x", "y", "z", "stuck"], 0.0)
    assert_same_rows(reach_probability(transitions, "goal"), list(expected.items()))


def test_page_rank_does_not_modify_caller_session(spark, monkeypatch):
    observed_settings = set()
    original_materialize = walks.materialize

    def materialize_spy(df):
        observed_settings.add(
            (spark.conf.get("spark.sql.adaptive.enabled"), task_count(spark))
        )
        return original_materialize(df)

    monkeypatch.setattr(walks, "materialize", materialize_spy)
    edges = spark.createDataFrame(
        [(0, 1, 1), (1, 0, 1)], "source long, target long, weight long"
    )
    assert page_rank(spark.range(2).toDF("node"), edges).sparkSession is spark
    assert observed_settings == {("true", 8)}
    assert (
        SparkSession.builder.getOrCreate().conf.get("spark.sql.adaptive.enabled")
        == "true"
    )
    assert SparkSession.active().conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("narrow_limit", [0, 6, 25, 1000])
def test_top_overlaps_are_exact_for_any_degree_threshold(spark, narrow_limit):
    rng = random.Random(narrow_limit)
    names = [f"set {number}" for number in range(90)]
    degrees = [88, 80, 60, 30, 30, 24, 12, 9, 7] + [
        rng.randint(1, 5) for _ in range(25)
    ]
    pairs = [
        (name, member)
        for member, n in enumerate(degrees)
        for name in rng.sample(names, n)
    ]
    pairs += [("alone", 98), ("twin a", 99), ("twin b", 99)]
    memberships = spark.createDataFrame(pairs, "title string, user int")
    assert_same_rows(
        top_overlaps(memberships, "title", "user", 3, narrow_limit),
        brute_force.top_overlaps(brute_force.group(pairs), 3),
    )


def test_sets_of_very_different_sizes_are_not_paired(spark):
    small_sets = [(set_id, 1, 0) for set_id in range(4)]
    large_sets = [
        (set_id, 50, member) for set_id in range(4, 8) for member in range(50)
    ]
    overlap_counts = overlap._count_narrow_overlaps(
        spark.createDataFrame(small_sets + large_sets, "id int, size int, member int"),
        2,
    )
    expected = [*combinations(range(4), 2), *combinations(range(4, 8), 2)]
    assert rows(overlap_counts.select("id", "other_id")) == expected


def test_high_degree_members_do_not_cause_pair_explosion(spark):
    """A naive self-join on three members shared by 100,000 sets would produce 30 billion pairs."""
    shared_sets = spark.range(100_000).select(
        "id", F.explode(F.lit([1, 2, 3])).alias("user")
    )
    singleton_sets = spark.range(-30, 0).select("id", F.pmod("id", F.lit(3)) + 1)
    matches = top_overlaps(shared_sets.union(singleton_sets), "id", "user", 2).filter(
        "id >= 2"
    )
    summary = matches.groupBy("match_rank", "other", "shared", "jaccard").count()
    assert rows(summary) == [(1, 0, 3, 1.0, 99_998), (2, 1, 3, 1.0, 99_998)]


def test_tiling_emits_each_pair_once_per_bucket(spark):
    entries = [(1, owner, owner * 10) for owner in range(23)] + [
        (2, 1, 10),
        (2, 2, 20),
        (3, 5, 50),
    ]
    buckets = spark.createDataFrame(entries, "bucket int, owner int, size int")
    expected = [
        (a, a * 10, b, b * 10) for a, b in [*combinations(range(23), 2), (1, 2)]
    ]
    assert_same_rows(pairs_within_buckets(buckets, tile_rows=5), expected)


def test_hot_buckets_are_split_unless_their_sets_are_similar(spark):
    popular_items = {1, 2, 3, 4, 5}
    diverse_sets = {
        owner: popular_items | set(range(owner * 10, owner * 10 + 5))
        for owner in range(10, 40)
    }
    diverse_sets[40] = diverse_sets[10] - {100} | {999}
    similar_sets = {
        owner: set(range(1000, 1020)) - {owner + 950} for owner in range(50, 62)
    }
    entries = [(1, owner, 10) for owner in diverse_sets] + [
        (2, owner, 19) for owner in similar_sets
    ]
    pairs = [
        (owner, item)
        for owner, items in (diverse_sets | similar_sets).items()
        for item in items
    ]
    split_buckets = split_hot_buckets(
        spark.createDataFrame(entries, "bucket bigint, owner int, size int"),
        spark.createDataFrame(pairs, "owner int, item bigint"),
        threshold=0.6,
        crowd_size=10,
    )
    rare_item_pairs = [(10, 40)] * len(
        diverse_sets[10] & diverse_sets[40] - popular_items
    )
    candidate_pairs = pairs_within_buckets(split_buckets).select("left", "right")
    assert rows(candidate_pairs) == [*rare_item_pairs, *combinations(similar_sets, 2)]


def test_similar_sets_have_exact_scores_high_recall_and_all_identical_pairs(spark):
    rng = random.Random(2)
    sets = {}
    for cluster in range(40):
        songs = range(cluster * 100, cluster * 100 + 20)
        sets |= {
            cluster * 10 + member: set(rng.sample(songs, 16)) for member in range(4)
        }
        sets |= {
            cluster * 10 + 8: sets[cluster * 10],
            -cluster - 1: sets[cluster * 10 + 1],
        }
    small_sets = {900: {1, 2}, 901: {1, 2}}
    pairs = [
        (owner, item) for owner, items in (sets | small_sets).items() for item in items
    ]
    items = spark.createDataFrame(pairs * 2, "owner bigint, item bigint")

    actual = rows(find_similar_sets(items, 0.6, min_size=10))
    expected = {pair for pair in brute_force.pairwise_overlaps(sets) if pair[3] >= 0.6}
    assert len(actual) == len(set(actual))
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)
