"""Tests that maintenance jobs are crash-safe, idempotent and rewrite only the affected data.

The corrupt dump line is synthetic test data.
"""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import NOON_MS, FakeBroker, format_dump_line, make_df, message, rows
from tonelake.feeds import LISTENS, PAGE_VIEWS
from tonelake.functions.times import DAY_MS, HOUR_MS
from tonelake.plans.maintenance import compaction
from tonelake.plans.maintenance.backfill import backfill
from tonelake.plans.maintenance.compaction import compact, partition_sizes
from tonelake.plans.maintenance.erasure import erase_users
from tonelake.plans.maintenance.leftovers import find_orphan_files
from tonelake.plans.maintenance.merging import MergedListens
from tonelake.plans.maintenance.recovery import (
    CORRUPT_LINE_SCHEMA,
    recover_missing_listens,
)
from tonelake.plans.maintenance.refreshing import DailyArtistPlays
from tonelake.session import session_settings
from tonelake.storage.landed import LayoutMismatchError
from tonelake.storage.versioned import VersionedTable
from tonelake.streaming.app import run_streams
from tonelake.streaming.ingest import land_feeds, landing_table, start_landing


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


@pytest.fixture
def land(lake, tmp_path):
    """Return a function that ingests one batch of listens with the given timestamps."""
    broker = FakeBroker(lake, tmp_path / "inbox")

    def land_batch(*timestamps):
        broker.send(
            *(message(LISTENS.topic, {"ts": ts, "artist": "live"}) for ts in timestamps)
        )
        land_feeds(broker.app, [LISTENS])

    return land_batch


@pytest.fixture
def fragmented(lake, land):
    """Return a table with three files each in hour=12 and the null partition, one in hour=13."""
    land(NOON_MS, NOON_MS, None, NOON_MS + HOUR_MS)
    land(NOON_MS, None)
    land(NOON_MS + 1, None)
    return lake.landed(LISTENS)


def files_per_hour(table) -> dict:
    sizes_df = partition_sizes(table.read_with_files(), table.partition_by)
    return dict(rows(sizes_df.select("hour", "n_files")))


def past_listen(ts, artist="Ada", item=0) -> dict:
    return {"ts": ts, "sessionid": 1, "iteminsession": item, "artist": artist}


def listen_payload(ts, artist="Ada", item=0) -> dict:
    return {"ts": ts, "sessionId": 1, "itemInSession": item, "artist": artist}


def test_compaction_preserves_rows_and_stream_resumes(fragmented, land):
    rows_before = rows(fragmented.read())
    files_before = set(fragmented.read().inputFiles())
    compact(fragmented)
    assert rows(fragmented.read()) == rows_before
    assert files_per_hour(fragmented) == {12: 1, 13: 1, None: 1}
    compacted_files = set(fragmented.read().inputFiles())
    assert ["hour=13" in path for path in compacted_files & files_before] == [True]

    compact(fragmented)
    assert set(fragmented.read().inputFiles()) == compacted_files

    land(NOON_MS + 2)
    assert files_per_hour(fragmented) == {12: 2, 13: 1, None: 1}
    compact(fragmented)
    assert files_per_hour(fragmented) == {12: 1, 13: 1, None: 1}
    assert fragmented.read().count() == len(rows_before) + 1


def test_compaction_splits_identical_rows_into_target_size_files(lake, land):
    for _ in range(5):
        land(*[NOON_MS] * 300)
    table = lake.landed(LISTENS)
    n_bytes = (
        partition_sizes(table.read_with_files(), table.partition_by).first().n_bytes
    )
    compact(table, target_bytes=n_bytes // 4 + 1, tolerated_surplus=0.25)
    assert table.version().number == 0, "one file in five too many is tolerated"
    compact(table, target_bytes=n_bytes // 3 + 1)
    rows_per_file = Counter(rows(table.read_with_files().select("file_path")))
    assert (len(rows_per_file), rows_per_file.total()) == (3, 1500)
    assert min(rows_per_file.values()) > 400


def test_compaction_fails_when_concurrent_backfill_commits_first(
    spark, fragmented, monkeypatch
):
    original_repartition = compaction._deal_into_files

    def backfill_then_repartition(*args):
        backfill(
            make_df(spark, LISTENS.topic, [past_listen(NOON_MS, "past")]), fragmented
        )
        return original_repartition(*args)

    monkeypatch.setattr(compaction, "_deal_into_files", backfill_then_repartition)
    with pytest.raises(FileExistsError):
        compact(fragmented)
    assert rows(fragmented.read().filter("hour = 12").select("artist")) == [("past",)]


def test_unpartitioned_table_compacts_fully_and_rejects_partition_operations(
    spark, lake, tmp_path
):
    broker = FakeBroker(lake, tmp_path / "inbox")
    for timestamps in ([NOON_MS, NOON_MS + HOUR_MS], [NOON_MS]):
        broker.send(*(message(LISTENS.topic, {"ts": ts}) for ts in timestamps))
        land_feeds(broker.app, [LISTENS], partition_by=())
    table = lake.landed(LISTENS)
    rows_before = rows(table.read())
    compact(table)
    assert (rows(table.read()), len(table.read().inputFiles())) == (rows_before, 1)
    with pytest.raises(LayoutMismatchError):
        land_feeds(broker.app, [LISTENS])
    with pytest.raises(LayoutMismatchError):
        backfill(make_df(spark, LISTENS.topic, [past_listen(NOON_MS)]), table)
    with pytest.raises(LayoutMismatchError):
        compact(table, since=date(2025, 10, 28))


def test_deleting_orphan_files_preserves_table_contents(spark, lake, fragmented, land):
    partitioned = lake.table("numbers", "id bigint, part int", ["part"])
    partitioned.replace(spark.range(4).withColumn("part", F.col("id") % 2))
    partitioned.replace_partitions(
        spark.range(9, 10).withColumn("part", F.lit(1)), {"part=1"}
    )
    unpartitioned = lake.table("plain", "id bigint")
    for n_rows in (1, 2):
        unpartitioned.replace(spark.range(n_rows, numPartitions=1))
    base_version = unpartitioned.current()
    pending_write = unpartitioned.write(base_version, spark.range(7, 8))
    compact(fragmented)
    land(NOON_MS + 2)
    rows_before = [rows(table.read()) for table in (partitioned, fragmented)]

    orphan_files = find_orphan_files(lake).collect()
    reason_counts = Counter(
        row.reason for row in orphan_files if row.path.endswith(".parquet")
    )
    assert reason_counts == {"outdated": 2, "unlogged": 6}
    for row in orphan_files:
        Path(lake.path(row.path)).unlink()
    unpartitioned.commit(base_version, pending_write, ())
    assert [rows(table.read()) for table in (partitioned, fragmented)] == rows_before
    assert rows(unpartitioned.read()) == [(0,), (1,), (7,)]


def test_backfill_overwrites_only_affected_partitions_and_is_idempotent(
    spark, lake, land
):
    land(NOON_MS, NOON_MS + HOUR_MS)
    table = lake.landed(LISTENS)
    backfill(
        make_df(spark, LISTENS.topic, [past_listen(NOON_MS - DAY_MS, "older")]), table
    )
    history_df = make_df(
        spark, LISTENS.topic, [past_listen(NOON_MS + 5, "past")] * 2 + [{}]
    )
    expected = [
        (NOON_MS - DAY_MS, "older"),
        *[(NOON_MS + 5, "past")] * 2,
        (NOON_MS + HOUR_MS, "live"),
    ]
    for _ in range(2):
        backfill(history_df, table)
        assert rows(table.read().select("ts", "artist")) == [*expected, (None, None)]
    land(NOON_MS + 6)
    assert table.read().filter("hour = 12 and date = '2025-10-28'").count() == 3


def test_backfill_nulls_ids_that_overflow_column_type(spark, lake):
    table = lake.landed(PAGE_VIEWS)
    backfill(
        make_df(
            spark, PAGE_VIEWS.topic, [{"ts": NOON_MS, "userid": 2**40, "sessionid": 3}]
        ),
        table,
    )
    assert rows(table.read().select("userId", "sessionId")) == [(None, 3)]


def test_recovery_inserts_missing_listens_once_and_quarantines_corrupt_lines(
    spark, lake
):
    def make_dump_line(*args, **fields) -> str:
        return format_dump_line(
            b"1", json.dumps(listen_payload(*args) | fields).encode()
        )

    dump_lines = {
        (2, 1): make_dump_line(2, "later copy"),
        (1, 1): "key,value",
        (1, 2): make_dump_line(1, "stored already"),
        (1, 3): make_dump_line(2, "Zoë's", city="Alba"),
        (1, 4): make_dump_line(None),
        (1, 5): ",",
        (1, 6): make_dump_line(3)[:-5],
    }
    records = [
        {"dump_id": d, "line_no": n, "csv_line": text}
        for (d, n), text in dump_lines.items()
    ]
    lines_df = make_df(spark, "listen_archive", records)
    listens = lake.table("a", LISTENS.history_schema)
    quarantine = lake.table("b", CORRUPT_LINE_SCHEMA)
    listens.replace(make_df(spark, LISTENS.topic, [past_listen(1)]))

    for expected in ([(2, 1, 3)], []):
        assert (
            rows(
                recover_missing_listens(lines_df, listens, quarantine).select(
                    "ts", "dump_id", "line_no"
                )
            )
            == expected
        )
        stored_df = listens.read().select("ts", "artist", "city")
        assert rows(stored_df) == [(1, "Ada", None), (2, "Zoë's", "Alba")]
        assert rows(quarantine.read()) == [(1, 6, dump_lines[1, 6])]


@pytest.mark.parametrize(("max_writes", "kept_days"), [(2, [27]), (30, [27, 28])])
def test_merge_keeps_latest_message_and_rewrites_only_frequently_updated_partitions(
    spark, lake, monkeypatch, max_writes, kept_days
):
    def make_message(arrival_ms: int, *args) -> dict:
        return message(LISTENS.topic, listen_payload(*args), arrival_ms)

    listens = MergedListens(lake, max_writes)
    history = [
        past_listen(NOON_MS - DAY_MS),
        past_listen(NOON_MS),
        past_listen(NOON_MS - DAY_MS, None),
    ]
    listens.load(make_df(spark, LISTENS.topic, history))
    rows_before = rows(listens.read())
    files_before = set(listens.table.read().inputFiles())
    newer_df = make_df(
        spark,
        "topic_messages",
        [make_message(NOON_MS + 9, NOON_MS, None), make_message(NOON_MS, -4, "Bo")],
    )
    older_df = make_df(
        spark, "topic_messages", [make_message(NOON_MS + 1, NOON_MS, "stale")]
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedTable, "commit", stop)
        listens.merge(newer_df)
    assert rows(listens.read()) == rows_before

    for messages_df in (newer_df, newer_df, older_df):
        listens.merge(messages_df)
        assert rows(listens.read().select("ts", "artist", "origin")) == [
            (-4, "Bo", "inserted"),
            (NOON_MS - DAY_MS, "Ada", "kept"),
            (NOON_MS, None, "replaced"),
        ]
    unchanged_files = files_before & set(listens.table.read().inputFiles())
    assert (
        sorted(
            int(path.split("event_date=2025-10-")[1][:2]) for path in unchanged_files
        )
        == kept_days
    )


def test_refresh_does_not_double_count_plays_after_crash(spark, lake, monkeypatch):
    plays = DailyArtistPlays(lake)
    plays.build(
        make_df(
            spark, LISTENS.topic, [past_listen(NOON_MS - DAY_MS), past_listen(NOON_MS)]
        )
    )
    files_before = set(plays.report.read().inputFiles())
    incoming_df = make_df(
        spark,
        LISTENS.topic,
        [past_listen(NOON_MS), *[past_listen(NOON_MS, item=1)] * 2],
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(plays.report, "commit", stop)
        plays.refresh(incoming_df)
    for expected_added in (1, 0):
        assert rows(plays.refresh(incoming_df)) == [
            (date(2025, 10, 27), "Ada", 1, 0),
            (date(2025, 10, 28), "Ada", 2, expected_added),
        ]
    unchanged_files = files_before & set(plays.report.read().inputFiles())
    assert ["event_date=2025-10-27" in path for path in unchanged_files] == [True]


def test_erasure_matches_sessions_across_feeds_and_preserves_other_users(spark, lake):
    schema = "userid bigint, sessionid bigint"
    unrelated_rows = [(2, 10), (2, 10), (10, 1), (None, 1), (None, None)]
    feeds = {
        "logins": spark.createDataFrame([(1, 10), (1, None)], schema),
        "views": spark.createDataFrame([(None, 10), *unrelated_rows], schema),
    }
    result = erase_users(
        feeds, spark.createDataFrame([(1,), (None,)], "userid bigint"), lake
    )
    assert (rows(result["logins"]), rows(result["views"])) == ([], unrelated_rows)


def test_crashed_batch_file_is_orphaned_after_later_batch_commits(lake, land):
    land(NOON_MS)
    (committed_file,) = Path(lake.landing_path(LISTENS.table)).glob("*/*/part-*")
    orphan_file = committed_file.with_name("part-crashed.parquet")
    orphan_file.write_bytes(committed_file.read_bytes())
    assert rows(find_orphan_files(lake)) == []

    land(NOON_MS)
    orphans_df = find_orphan_files(lake).select("path", "reason")
    assert rows(orphans_df) == [(str(orphan_file.relative_to(lake.root)), "unlogged")]
    assert lake.landed(LISTENS).read().count() == 2


def test_compaction_rejects_schema_missing_extra_ingested_columns(lake, tmp_path):
    broker = FakeBroker(lake, tmp_path / "inbox")
    extra_columns = ["msg_offset"]
    for _ in range(2):
        broker.send(message(LISTENS.topic, {"ts": NOON_MS}))
        run_streams([start_landing(broker.app, LISTENS, keep=extra_columns)])
    with pytest.raises(LayoutMismatchError, match="msg_offset"):
        compact(landing_table(lake, LISTENS))

    table = lake.landed(LISTENS)
    assert "msg_offset" in table.read().columns
    rows_before = rows(table.read())
    compact(table)
    assert (rows(table.read()), len(table.read().inputFiles())) == (rows_before, 1)


def test_parquet_reader_sees_only_compacted_files_after_incremental_compaction(
    spark, fragmented
):
    rows_before = rows(spark.read.parquet(fragmented.path))
    compact(fragmented, step_bytes=1)
    df = spark.read.parquet(fragmented.path)
    assert (rows(df), len(df.inputFiles()), fragmented.version().number) == (
        rows_before,
        3,
        2,
    )
    assert all("listen_events/date=" in path for path in df.inputFiles())


def test_parquet_reader_sees_each_backfilled_row_once(spark, lake):
    table = lake.landed(LISTENS)
    for timestamps in (
        [NOON_MS, NOON_MS + HOUR_MS],
        [NOON_MS + 1, None],
        [NOON_MS + 1, None],
    ):
        backfill(
            make_df(spark, LISTENS.topic, list(map(past_listen, timestamps))), table
        )
    df = spark.read.parquet(table.path).select("ts", "hour")
    assert rows(df) == [(NOON_MS + 1, 12), (NOON_MS + HOUR_MS, 13), (None, None)]


def test_stream_initializes_once_on_backfilled_table(spark, lake, land):
    table = lake.landed(LISTENS)
    backfill(make_df(spark, LISTENS.topic, [past_listen(NOON_MS - DAY_MS)]), table)
    land(NOON_MS)
    land(NOON_MS + 1)
    df = spark.read.parquet(table.path).select("ts")
    assert rows(df) == [(NOON_MS - DAY_MS,), (NOON_MS,), (NOON_MS + 1,)]
    assert not table.log.awaits_stream()


def test_replaced_files_remain_excluded_after_sink_log_compaction(spark, lake, land):
    with session_settings(
        spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}
    ):
        for n_batches in (3, 2):
            for _ in range(n_batches):
                land(NOON_MS)
            compact(lake.landed(LISTENS))
        land(NOON_MS)
        df = spark.read.parquet(lake.landed(LISTENS).path)
        assert (df.count(), len(df.inputFiles())) == (6, 2)


def test_parquet_reader_sees_no_erased_rows_after_second_erasure(spark, lake):
    feeds = {
        "views": spark.createDataFrame(
            [(1, 1), (2, 2), (3, 3)], "userid long, sessionid long"
        )
    }
    for n_users in (1, 2):
        erase_users(feeds, spark.range(1, n_users + 1).toDF("userid"), lake)
    assert rows(spark.read.parquet(lake.path("tables/erased/views"))) == [(3, 3)]
    assert {row.reason for row in find_orphan_files(lake).collect()} == {"outdated"}
