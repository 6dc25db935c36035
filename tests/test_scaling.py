"""Test the query plan properties that determine how jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import physical_plan, rows
from tonelake.catalog import all_jobs
from tonelake.feeds import LISTENS
from tonelake.functions.events import has_valid_ts_and_fields
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import MINUTE_MS
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import distinct_events
from tonelake.operators.sequences import Running, Sequences
from tonelake.session import session_defaults
from tonelake.sources.tables import read_feed, read_messages
from tonelake.streaming.app import StreamApp, run_streams
from tonelake.streaming.ingest import start_landing

JOBS = all_jobs()

# Make a few thousand rows behave like a table too large to broadcast or coalesce.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def small(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Yield 60,000 events, a third of which have the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1).alias("key")
    with session_defaults(spark, LARGE_DATA_CONF):
        ids = spark.range(60_000, numPartitions=8)
        yield ids.select(key, (F.col("id") * MINUTE_MS / 10).cast("long").alias("ts"))


def largest_task_share(events) -> float:
    """Return the largest fraction of rows with key 0 produced by a single task."""
    partition_counts = events.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 0)
    )
    counts = [row[1] for row in partition_counts.collect()]
    assert sum(counts) == 20_000
    return max(counts) / sum(counts)


@pytest.mark.parametrize("squeeze", [1, 600], ids=["over days", "within ten minutes"])
def test_ordered_operators_distribute_hot_key_with_exact_results(skewed, squeeze):
    events = skewed.withColumn("ts", F.expr(f"ts div {squeeze}"))
    window = Window.partitionBy("key").orderBy("ts")

    with_next = Sequences.of(events, "key", "ts").with_next()
    assert largest_task_share(with_next) < 0.2
    expected = events.withColumn("next", F.lead("ts").over(window))
    assert rows(with_next.withColumn("next", F.col("next.ts"))) == rows(expected)

    totals = Sequences.of(events, "key", "ts").with_running(
        {"so_far": Running.sum(F.lit(1))}
    )
    assert largest_task_share(totals.where("so_far > 0")) < 0.2
    assert rows(totals) == rows(events.withColumn("so_far", F.count("*").over(window)))


def test_hot_key_with_identical_timestamps_is_distributed(skewed):
    events = skewed.select("key", F.lit(0).alias("ts"), F.col("ts").alias("item"))
    with_next = Sequences.of(events, "key", "ts", "item").with_next()
    assert largest_task_share(with_next.where(~F.col("next.item").eqNullSafe(-1))) < 0.2
    next_item = F.lead("item").over(Window.partitionBy("key").orderBy("item"))
    assert rows(with_next.select("item", "next.item")) == rows(
        events.select("item", next_item)
    )


def test_join_between_aggregations_splits_skewed_partition(spark, skewed):
    force_skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.set(force_skew_join_key, "false")
    try:
        starts = skewed.groupBy("key").agg(F.min("ts").alias("start"))
        durations = (
            skew_safe_join(skewed, starts, ["key"])
            .groupBy("key")
            .agg(F.max(F.expr("ts - start")))
        )
        durations.collect()
    finally:
        spark.conf.set(force_skew_join_key, "true")
    assert "skew=true" in physical_plan(durations)


def test_payload_is_parsed_once_with_pruned_schema(spark, small):
    listens = decode_fields(
        read_messages(spark, small, LISTENS.topic), LISTENS, "ts", "artist"
    )
    plan = physical_plan(listens.where(has_valid_ts_and_fields("artist")))
    assert plan.count("from_json") == 1
    assert "userAgent" not in plan
    assert "EqualTo(topic,listen_events)" in plan


def test_ingestion_uses_one_parse_and_one_shuffle(spark, small):
    query = start_landing(StreamApp.replaying(spark, small), LISTENS)
    run_streams([query])
    plan = query._jsq.explainInternal(False).partition("== Initial Plan")[0]
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 1)


def test_deduplication_does_not_shuffle_unused_columns(spark, small):
    plan = physical_plan(distinct_events(read_feed(spark, small, LISTENS), "userid"))
    (exchange,) = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert re.findall(r"(\w+)#", exchange) == ["userid", "_hash0", "_hash1"]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("active_users_rolling", {"ts", "userid"}),
        ("weekly_artist_chart", {"ts", "userid", "artist"}),
        ("upgrade_funnel", {"ts", "sessionid", "page"}),
        ("impossible_travel", {"ts", "userid", "lat", "lon"}),
        ("feed_outage_windows", {"ts"}),
    ],
)
def test_scans_prune_columns_and_push_down_timestamp_filter(
    spark, small, name, columns
):
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(JOBS[name](spark, small))
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert scans
    for filters, schema in scans:
        assert set(re.findall(r"(\w+):", schema)) == columns
        assert "GreaterThanOrEqual(ts,0)" in filters


@pytest.mark.parametrize(
    "name", ["daily_top_songs", "preview_latest_messages", "similar_artists"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(JOBS[name](spark, small))
    )


@pytest.mark.parametrize(
    "name",
    [
        "linked_account_groups",
        "song_flow_rank",
        "similar_artists",
        "user_level_history",
    ],
)
def test_results_survive_loss_of_shuffle_files_and_cached_blocks(spark, small, name):
    result = JOBS[name](spark, small)
    before = rows(result)
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert rows(result) == before != []


@pytest.mark.parametrize(
    "job",
    [job for job in JOBS.values() if re.search(r"\.(reports|abuse)\.", job.__module__)],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, small, job):
    plan = physical_plan(job(spark, small))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
