"""Tests that MinHash search keeps shuffle size linear in its input without losing recall."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import rows
from tonelake.operators import minhash
from tonelake.operators.minhash import find_similar_sets
from tonelake.session import session_settings

# Disable auto-broadcast and partition coalescing so small inputs shuffle and join like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_items_df(spark, sets):
    pairs = [(owner, item) for owner, items in sets.items() for item in items]
    return spark.createDataFrame(pairs, "owner bigint, item bigint")


def random_sets(count, set_size, universe_size):
    rng = random.Random(count)
    return {
        owner: set(rng.sample(range(universe_size), set_size)) for owner in range(count)
    }


@pytest.fixture
def shuffled_bytes(spark, tmp_path_factory):
    """Return a function that runs the search and sums shuffle write bytes from the event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def measure(sets):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "search", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            with session_settings(spark, LARGE_DATA_CONF):
                find_similar_sets(make_items_df(spark, sets), 0.6).collect()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "search").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        )

    return measure


def test_partial_signatures_are_not_shuffled_from_every_task(shuffled_bytes):
    bytes_per_item = shuffled_bytes(random_sets(500, 40, 10**9)) / (500 * 40)
    assert 0 < bytes_per_item < 200


def test_false_positive_candidate_pairs_are_not_shuffled(shuffled_bytes):
    """Any two sets overlap by about a third, so a constant fraction of pairs shares a bucket."""
    small_bytes, large_bytes = (
        shuffled_bytes(random_sets(count, 20, 60)) for count in (1_000, 4_000)
    )
    assert large_bytes < 5 * small_bytes


def test_jaccard_upper_bound_holds_across_sketch_widths_and_is_tight_for_equal_sizes(
    spark,
):
    sizes = [1, 9, 15, 16, 17, 24, 33, 40, 300, 500, 15_000, 25_000]
    ranges = [range(start, start + size) for size in sizes for start in (0, size // 2)]
    sets = dict(enumerate(map(set, ranges)))
    items_df = make_items_df(spark, sets)
    sizes_df = items_df.groupBy("owner").agg(F.count("*").alias("size"))
    sketches_df = minhash._build_sketches(items_df.join(sizes_df, "owner")).join(
        sizes_df, "owner"
    )
    pairs_df = sketches_df.select(F.struct("*").alias("a")).crossJoin(
        sketches_df.select(F.struct("*").alias("b"))
    )
    bound_col = minhash._jaccard_upper_bound(F.col("a"), F.col("b"))
    bounds = rows(
        pairs_df.select("a.owner", "b.owner", bound_col).toDF("left", "right", "bound")
    )
    assert len(bounds) == len(sets) ** 2
    for left, right, upper_bound in bounds:
        jaccard = len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        assert upper_bound >= jaccard
        if len(sets[left]) == len(sets[right]):
            assert upper_bound < jaccard + 0.25


def test_large_sets_are_matched_without_collecting_items(spark, monkeypatch):
    sets = {size: set(range(size)) for size in range(10, 41)}
    matches = rows(find_similar_sets(make_items_df(spark, sets), 0.6, miss_rate=1e-6))
    assert matches == sorted(
        pair for pair in brute_force.pairwise_overlaps(sets) if pair[3] >= 0.6
    )
    monkeypatch.setattr(minhash, "_GATHER_LIMIT", 24)
    assert (
        rows(find_similar_sets(make_items_df(spark, sets), 0.6, miss_rate=1e-6))
        == matches
    )
