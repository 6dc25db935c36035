"""Tests for the ingestion, archiving and monitoring streams.

The corrupted payloads are synthetic.
"""

import csv
import json
import os
import time
from dataclasses import replace
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.support import (
    NOON_MS,
    FakeBroker,
    assert_same_rows,
    delete_last_commit,
    make_df,
    message,
    ms_to_datetime,
    physical_plan,
    rows,
)
from tonelake.feeds import FEEDS, LISTENS, LOGINS, PAGE_VIEWS
from tonelake.functions.times import MIN_CALENDAR_MS, HOUR_MS
from tonelake.plans.ingestion.rehearsals import (
    WIDE_PAGE_VIEWS,
    create_replay_app,
    read_live_broker,
)
from tonelake.session import session_defaults
from tonelake.sources.messages import FileSource, KafkaSource, from_kafka
from tonelake.storage.lake import Lake
from tonelake.storage.landed import LayoutMismatchError
from tonelake.streaming.app import (
    AVAILABLE_NOW,
    ModeMismatchError,
    MissingCheckpointError,
    MissingOutputError,
    StreamApp,
    run_streams,
)
from tonelake.streaming.archive import LosslessArchive, TextArchive
from tonelake.streaming.ingest import land_feeds, landing_table, start_landing
from tonelake.streaming.monitor import for_each_batch, start_monitor, traffic_table
from tonelake.streaming.progress import (
    get_broker_backlog,
    build_progress_report,
    recording_progress,
)
from tonelake.streaming.quarantine import land_validated, quarantine_table
from tonelake.streaming.receipts import MessagesLostError

NULL = "__HIVE_DEFAULT_PARTITION__"

# Every pair of CSV special characters, both adjacent and surrounding other text.
_SPECIAL_BYTES = [
    b"",
    b"\xef\xbb\xbf",
    *(bytes([byte]) for byte in b',"\\\n\r \t#\0\xff'),
]
EDGE_CASE_BYTES = [None, b"key", b"value", b"x" * 70_000] + [
    left + middle + right
    for left, middle, right in product(_SPECIAL_BYTES, [b"", b"a"], _SPECIAL_BYTES)
]


@pytest.fixture
def broker(lake, tmp_path) -> FakeBroker:
    return FakeBroker(lake, tmp_path / "inbox")


def listen(ts: int | None, **fields) -> dict:
    return message(LISTENS.topic, {"ts": ts, **fields})


def data_files(directory: str) -> list[Path]:
    return sorted(
        path.relative_to(directory) for path in Path(directory).rglob("part-*")
    )


def read_landed_timestamps(lake: Lake) -> list[int | None]:
    return [ts for (ts,) in rows(lake.landed(LISTENS).read().select("ts"))]


def test_each_feed_gets_its_own_table_and_checkpoint(broker, lake):
    broker.send(
        *(
            message(topic, {"ts": NOON_MS})
            for topic in [*(f.topic for f in FEEDS), "stray"]
        )
    )
    land_feeds(broker.app)
    tables = ["auth_events", "listen_events", "page_view_event", "status_change_events"]
    assert [str(file.parent) for file in data_files(lake.path("bronze/events"))] == [
        f"{table}/date=2025-10-28/hour=12" for table in tables
    ]
    checkpoints = {
        path.name for path in Path(lake.path("checkpoints/bronze")).iterdir()
    }
    assert checkpoints == {feed.topic for feed in FEEDS}


def test_duplicate_malformed_and_late_messages_each_land_once_across_restarts(
    broker, lake
):
    path = lake.landed(LISTENS).path
    broker.send(listen(NOON_MS), listen(NOON_MS), message(LISTENS.topic, b"not json"))
    land_feeds(broker.app, [LISTENS])
    initial_files = data_files(path)
    land_feeds(broker.app, [LISTENS])
    assert data_files(path) == initial_files

    broker.send(listen(MIN_CALENDAR_MS), listen(NOON_MS + 1))
    land_feeds(broker.app, [LISTENS])
    assert read_landed_timestamps(lake) == [
        MIN_CALENDAR_MS,
        NOON_MS,
        NOON_MS,
        NOON_MS + 1,
        None,
    ]
    assert set(initial_files) < set(data_files(path))
    assert [str(file.parent) for file in data_files(path)] == [
        "date=0001-01-01/hour=0",
        *["date=2025-10-28/hour=12"] * 2,
        f"date={NULL}/hour={NULL}",
    ]


def test_batch_replay_after_crash_is_idempotent(broker, lake):
    broker.send(listen(NOON_MS))
    land_feeds(broker.app, [LISTENS])
    delete_last_commit(lake, "bronze/listen_events")
    broker.send(listen(NOON_MS + 1))
    land_feeds(broker.app, [LISTENS])
    assert read_landed_timestamps(lake) == [NOON_MS, NOON_MS + 1]


def test_rejects_empty_checkpoint_for_table_with_existing_batches(broker, lake):
    broker.send(listen(NOON_MS))
    land_feeds(broker.app, [LISTENS])
    table = lake.landed(LISTENS)
    with pytest.raises(MissingCheckpointError):
        broker.app.start("elsewhere", table.sink(table.follow()), table)


def test_stream_failure_propagates_and_stops_other_streams(broker, spark):
    def fail_batch(batch_df, batch_id):
        raise ValueError("the second stream broke")

    broker.send(listen(NOON_MS))
    app = replace(broker.app, trigger="1 minute")
    with pytest.raises(StreamingQueryException, match="the second stream broke"):
        run_streams(
            [
                start_landing(app, LOGINS),
                for_each_batch(app, "broken", LISTENS, fail_batch),
            ]
        )
    assert spark.streams.active == []


def test_startup_failure_stops_already_started_streams(broker, spark, tmp_path):
    valid_app = replace(broker.app, trigger="1 minute")
    invalid_app = replace(valid_app, source=FileSource(str(tmp_path / "missing")))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_streams(
            start_landing(*args)
            for args in [(valid_app, LOGINS), (invalid_app, LISTENS)]
        )
    assert spark.streams.active == []


def test_processing_time_trigger_ingests_new_messages_while_running(broker, lake):
    assert StreamApp(broker.app.source, lake).trigger == "1 minute"
    query = start_landing(replace(broker.app, trigger="100 milliseconds"), LISTENS)
    try:
        for expected_count in (1, 2):
            broker.send(listen(NOON_MS))
            deadline = time.monotonic() + 60
            while len(read_landed_timestamps(lake)) < expected_count:
                assert time.monotonic() < deadline
    finally:
        query.stop()
    assert read_landed_timestamps(lake) == [NOON_MS, NOON_MS]


def test_starting_latest_skips_backlog_only_on_first_run(lake, tmp_path):
    broker = FakeBroker(
        lake, tmp_path / "inbox", starting="latest", max_files_per_batch=1
    )
    for timestamps in ([1, 2, 3], [4, 5], [6]):
        for ts in timestamps:
            broker.send(listen(ts))
        land_feeds(broker.app, [LISTENS])
    assert read_landed_timestamps(lake) == [4, 5, 6]


def test_ingests_file_with_old_modification_time(broker, lake):
    for ts in (1, 2):
        broker.send(listen(ts))
        if ts == 2:
            os.utime(max(broker.folder.iterdir()), (86_400, 86_400))
        land_feeds(broker.app, [LISTENS])
    assert read_landed_timestamps(lake) == [1, 2]


def test_unpartitioned_table_stores_date_and_hour_as_data_columns(broker, lake, spark):
    for ts in (NOON_MS, NOON_MS + HOUR_MS):
        broker.send(listen(ts))
        land_feeds(broker.app, [LISTENS], partition_by=())
    table = landing_table(lake, LISTENS, partition_by=())
    files = [f"{table.path}/{file.name}" for file in data_files(table.path)]
    stored_df = spark.read.parquet(*files).select("date", "hour")
    assert rows(stored_df) == [("2025-10-28", 12), ("2025-10-28", 13)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_hour_partition_is_written_by_multiple_tasks(
    broker, lake, spark, adaptive
):
    for file_index in range(6):
        noon_events = [
            listen(NOON_MS + n, song=f"{hash((file_index, n))}") for n in range(2000)
        ]
        broker.send(*noon_events, listen(NOON_MS - HOUR_MS))
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_defaults(spark, settings):
        land_feeds(broker.app, [LISTENS])
    partitions = [file.parent.name for file in data_files(lake.landed(LISTENS).path)]
    assert partitions.count("hour=12") >= 3
    assert partitions.count("hour=11") == 1
    assert len(read_landed_timestamps(lake)) == 6 * 2001


def test_read_range_prunes_partitions_and_pushes_down_filter(broker, lake):
    half_hour_ms = HOUR_MS // 2
    timestamps = [
        NOON_MS + step * half_hour_ms + offset
        for step in range(20, 28)
        for offset in (-1, 0)
    ]
    broker.send(*map(listen, timestamps), listen(None))
    land_feeds(broker.app, [LISTENS])
    table = lake.landed(LISTENS)
    for file in data_files(table.path):
        if file.parent.name not in ("hour=23", "hour=0"):
            (Path(table.path) / file).write_bytes(b"unreadable")
    start = NOON_MS + 23 * half_hour_ms
    end = NOON_MS + 26 * half_hour_ms
    range_df = table.read_range(ms_to_datetime(start), ms_to_datetime(end)).select("ts")
    assert rows(range_df) == [(ts,) for ts in timestamps if start <= ts < end]
    assert f"GreaterThanOrEqual(ts,{start})" in physical_plan(range_df)


def test_lands_valid_messages_and_quarantines_invalid_ones_with_raw_bytes(broker, lake):
    bigint_payload = {"ts": NOON_MS, "userId": 2**40}
    batches = [
        [
            message(LISTENS.topic, bigint_payload),
            message(PAGE_VIEWS.topic, bigint_payload),
        ],
        [message(LISTENS.topic, b"\xff{"), message(PAGE_VIEWS.topic, {"ts": NOON_MS})],
    ]
    for batch in batches:
        broker.send(*batch)
        land_validated(broker.app, [LISTENS, PAGE_VIEWS])
        delete_last_commit(lake, "bronze/quarantine")
    assert [lake.landed(feed).read().count() for feed in (LISTENS, PAGE_VIEWS)] == [
        1,
        1,
    ]
    assert rows(quarantine_table(lake).read().select("reason", "msg_value")) == [
        ("bad_field", json.dumps(bigint_payload).encode()),
        ("malformed", b"\xff{"),
    ]


def archive_in_two_runs(broker, archive) -> list[dict]:
    pairs = [
        *zip(EDGE_CASE_BYTES, EDGE_CASE_BYTES[1:]),
        *zip(EDGE_CASE_BYTES, EDGE_CASE_BYTES),
    ]
    messages = [
        message("topic", value, NOON_MS + 0.001, msg_key=key) for key, value in pairs
    ]
    for batch in (messages[::2], messages[1::2]):
        broker.send(*batch)
        run_streams([archive.start(broker.app)])
        delete_last_commit(broker.app.lake, archive.name)
    return messages


def test_text_archive_writes_standard_csv_and_preserves_special_characters(
    broker, lake
):
    archive = TextArchive(lake, "topic")
    expected = [
        tuple(
            (msg[name] or b"").decode(errors="replace")
            for name in ("msg_key", "msg_value")
        )
        for msg in archive_in_two_runs(broker, archive)
    ]
    actual = []
    for file in data_files(archive.path):
        with open(Path(archive.path) / file, newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == ["key", "value"]
        actual += map(tuple, records)
    assert sorted(actual) == sorted(expected)
    assert_same_rows(
        archive.read(), [(key or None, value or None) for key, value in expected]
    )


def test_lossless_archive_round_trips_raw_bytes(broker, lake, spark):
    archive = LosslessArchive(lake)
    expected_df = make_df(spark, "topic_messages", archive_in_two_runs(broker, archive))
    assert archive.restore().dtypes == expected_df.dtypes
    assert_same_rows(archive.restore(), expected_df)


def test_lossless_archive_preserves_arbitrary_topic_names(broker, lake, spark):
    messages = [
        message(topic, b"x") for topic in ("", " a+b%20", 'two\nlines,"é"', "topic")
    ]
    broker.send(*messages)
    archive = LosslessArchive(lake)
    run_streams([archive.start(broker.app)])
    assert_same_rows(archive.restore(), make_df(spark, "topic_messages", messages))


def test_archive_can_be_replayed_into_new_lake(broker, lake, spark, tmp_path):
    broker.send(listen(NOON_MS), listen(None), message("stray", b"ping"))
    archive = LosslessArchive(lake)
    run_streams([archive.start(broker.app)])
    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    land_feeds(StreamApp(archive.source, rebuilt_lake, AVAILABLE_NOW), [LISTENS])
    assert read_landed_timestamps(rebuilt_lake) == [NOON_MS, None]


def test_monitor_reports_each_batch_separately(broker, lake):
    reports = []
    for size in (25, 0, 3):
        broker.send(
            *(listen(NOON_MS, artist="Ada") for _ in range(size)),
            message("stray", b"ping"),
        )
        run_streams([start_monitor(broker.app, reports.append)])
    summary = [
        (report.batch_id, report.n_rows, len(report.preview)) for report in reports
    ]
    assert summary == [(0, 25, 20), (1, 0, 0), (2, 3, 3)]
    assert (reports[0].preview[0].artist, len(reports[0].preview[0])) == ("Ada", 19)
    assert rows(traffic_table(lake).read().select("batch_id", "n_rows")) == [
        (0, 25),
        (2, 3),
    ]


def test_progress_report_includes_backlog_and_flags_slow_batches(lake, tmp_path):
    assert rows(build_progress_report(lake)) == []
    broker = FakeBroker(lake, tmp_path / "inbox", max_files_per_batch=1)
    for _ in range(3):
        broker.send(listen(NOON_MS), listen(NOON_MS), message("stray", b"ping"))
    with recording_progress(broker.app):
        land_feeds(broker.app, [LISTENS])
    report_df = build_progress_report(lake).select(
        "stream", "batch_id", "n_rows", "backlog", "overran"
    )
    assert rows(report_df) == [
        ("bronze/listen_events", n, 2, 4 - 2 * n, False) for n in range(3)
    ]
    assert (
        rows(build_progress_report(lake, budget_ms=1).select("overran"))
        == [(True,)] * 3
    )


def test_broker_backlog_sums_offset_lag_across_partitions():
    source = SimpleNamespace(
        description="KafkaV2[Subscribe[t]]",
        endOffset='{"t": {"0": 10, "1": 7}}',
        latestOffset='{"t": {"0": 15, "1": 9}}',
    )
    assert get_broker_backlog(source) == 7


def test_kafka_defaults_to_earliest_offsets_and_fail_on_data_loss():
    assert KafkaSource("broker:9092").options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    custom_source = KafkaSource(
        "broker:9092", "latest", 5000, 64, False, {"security.protocol": "SSL"}
    )
    assert custom_source.options(None) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribePattern": ".*",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5000",
        "minPartitions": "64",
        "kafka.security.protocol": "SSL",
    }


def test_from_kafka_maps_records_to_common_message_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "t", 2, 9, ms_to_datetime(NOON_MS), 1)], schema
    )
    expected_message = message("t", b"v", msg_key=b"k", msg_partition=2, msg_offset=9)
    expected_df = make_df(spark, "topic_messages", [expected_message])
    assert from_kafka(kafka_df).dtypes == expected_df.dtypes
    assert_same_rows(from_kafka(kafka_df), expected_df)


@pytest.mark.parametrize("n_files", [1, 5])
def test_replay_batches_by_arrival_time_regardless_of_file_layout(
    spark, lake, tmp_path, n_files
):
    source_broker = FakeBroker(lake, tmp_path / "topic_messages.parquet")
    messages = [
        message(LISTENS.topic, {"ts": n}, NOON_MS + n * HOUR_MS) for n in range(9)
    ]
    for file_index in range(n_files):
        source_broker.send(*messages[file_index::n_files])
    batches = []
    app = create_replay_app(spark, str(tmp_path), LISTENS.topic)

    def collect_batch(batch_df, _):
        batches.append(sorted(row.ts for row in batch_df.collect()))

    run_streams([for_each_batch(app, "paced", LISTENS, collect_batch)])
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


@pytest.mark.parametrize(
    ("starting", "sizes"), [("earliest", [2, 1, 1]), ("latest", [1])]
)
def test_subscription_applies_start_position_and_rate_limit_and_detects_data_loss(
    spark, lake, tmp_path, starting, sizes
):
    source_broker = FakeBroker(lake, tmp_path / "topic_messages.parquet")

    def send_and_read(n_messages: int):
        for _ in range(n_messages):
            source_broker.send(listen(NOON_MS))
        options = {"starting": starting, "files_per_batch": 2, "lake_root": lake.root}
        return read_live_broker(spark, str(tmp_path), **options)

    send_and_read(3)
    assert [
        n for _, n in rows(send_and_read(1).select("batch_id", "n_messages"))
    ] == sizes
    source_broker.send(listen(NOON_MS))
    for expired_file in source_broker.folder.iterdir():
        expired_file.unlink()
    with pytest.raises(MessagesLostError):
        send_and_read(1)


@pytest.mark.parametrize(
    "modes", [(land_feeds, land_validated), (land_validated, land_feeds)]
)
def test_feed_cannot_switch_to_or_from_validated_mode(broker, lake, modes):
    run_first_mode, run_second_mode = modes
    broker.send(listen(NOON_MS), listen(None))
    run_first_mode(broker.app, [LISTENS])
    with pytest.raises(ModeMismatchError):
        run_second_mode(broker.app, [LISTENS])
    assert (
        lake.landed(LISTENS).read().count() + quarantine_table(lake).read().count() == 2
    )


def test_schema_evolution_allows_only_widening_and_preserves_existing_files(
    broker, lake
):
    payload = {"ts": NOON_MS, "userId": 2**40, "sessionId": 7, "network": "wifi"}
    broker.send(message(PAGE_VIEWS.topic, payload))
    land_feeds(broker.app, [PAGE_VIEWS])
    old_files = {path: path.read_bytes() for path in Path(lake.root).rglob("part-*")}
    broker.send(message(PAGE_VIEWS.topic, payload))
    with pytest.raises(LayoutMismatchError, match="userId"):
        land_feeds(broker.app, [PAGE_VIEWS.evolved("userId string")])
    land_feeds(broker.app, [WIDE_PAGE_VIEWS])
    with pytest.raises(LayoutMismatchError, match="network"):
        land_feeds(broker.app, [PAGE_VIEWS])

    merged_df = (
        lake.landed(PAGE_VIEWS)
        .read()
        .select("schema_version", "userId", "sessionId", "network")
    )
    assert rows(merged_df) == [(2, 2**40, 7, "wifi"), (None, None, 7, None)]
    assert old_files and all(
        path.read_bytes() == content for path, content in old_files.items()
    )


def test_incomplete_progress_recording_raises_timeout(broker, monkeypatch):
    monkeypatch.setattr("tonelake.streaming.progress._DRAIN_SECONDS", 0.1)
    app = replace(broker.app, trigger="1 minute")
    with pytest.raises(TimeoutError), recording_progress(app):
        active_query = start_landing(app, LISTENS)
    active_query.stop()


def test_each_stream_runs_in_its_own_scheduler_pool(spark, broker):
    def get_current_pool() -> str | None:
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    pools = []
    broker.send(listen(NOON_MS))
    for name in ("first", "second"):
        query = for_each_batch(
            broker.app, name, LISTENS, lambda *_: pools.append(get_current_pool())
        )
        run_streams([query])
    assert (pools, get_current_pool()) == (["first", "second"], None)


def test_rejects_checkpoint_from_different_table(broker):
    broker.send(listen(NOON_MS))
    land_feeds(broker.app, [LISTENS])
    with pytest.raises(MissingOutputError):
        land_feeds(broker.app, [replace(LISTENS, table="renamed")])


def test_starting_latest_on_empty_source_does_not_skip_later_messages(lake, tmp_path):
    broker = FakeBroker(lake, tmp_path / "inbox", starting="latest")
    land_feeds(broker.app, [LISTENS])
    broker.send(listen(NOON_MS))
    land_feeds(broker.app, [LISTENS])
    assert read_landed_timestamps(lake) == [NOON_MS]


def test_missing_replay_source_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="topic_messages.parquet"):
        land_feeds(StreamApp.replaying(spark, str(tmp_path)))
