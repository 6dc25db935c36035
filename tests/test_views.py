"""Tests that live view results are independent of message order, batching and crashes."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_messages, write_edge_case_data
from tests.support import (
    NOON_MS,
    FakeBroker,
    assert_matches_spec,
    delete_last_commit,
    make_df,
    message,
    rows,
    run_sql,
    write_data_dir,
)
from tonelake.feeds import LISTENS, LOGINS, PAGE_VIEWS
from tonelake.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tonelake.plans.maintenance.backfill import backfill
from tonelake.plans.maintenance.compaction import compact
from tonelake.session import session_settings
from tonelake.specs import spec_sql
from tonelake.storage.versioned import MAX_WRITES, VersionedTable
from tonelake.streaming.app import run_streams
from tonelake.streaming.ingest import land_feeds
from tonelake.streaming.views.discoveries import (
    ArtistDiscoveries,
    stream_artist_discoveries,
)
from tonelake.streaming.views.error_alerts import ErrorAlerts, stream_error_alerts
from tonelake.streaming.views.heavy_songs import HeavyHitterSongs
from tonelake.streaming.views.login_to_listen import (
    LoginToListen,
    stream_login_to_listen,
)
from tonelake.streaming.views.profiles import UserProfiles, upsert_user_profiles
from tonelake.streaming.views.trending import TrendingArtists, stream_trending_artists
from tonelake.streaming.views.unique_listens import UniqueListens, stream_dedup_listens
from tonelake.streaming.views.user_totals import UserTotals
from tonelake.streaming.views.visits import UserVisits, stream_user_visits

MIDNIGHT_MS = NOON_MS + 12 * HOUR_MS


@pytest.fixture
def broker(lake, tmp_path) -> FakeBroker:
    return FakeBroker(lake, tmp_path / "inbox")


def run_batch_and_crash(broker, view_class, messages, history_dir=None):
    """Process a batch with a new view instance, then delete its commit to force a replay."""
    view = view_class(broker.app.lake)
    broker.send(*messages)
    run_streams([view.start(broker.app, history_dir)])
    delete_last_commit(broker.app.lake, f"views/{view.name}")
    return view


@pytest.mark.parametrize(
    ("view_class", "job"),
    [
        (UniqueListens, stream_dedup_listens),
        (TrendingArtists, stream_trending_artists),
        (UserVisits, stream_user_visits),
        (LoginToListen, stream_login_to_listen),
        (UserProfiles, upsert_user_profiles),
        (ArtistDiscoveries, stream_artist_discoveries),
        (ErrorAlerts, stream_error_alerts),
    ],
)
def test_out_of_order_and_replayed_batches_match_spec(
    broker, tmp_path, view_class, job
):
    data_dir = write_edge_case_data(tmp_path / "data", seed=2)
    messages = generate_edge_case_messages(seed=2)
    for batch in (messages[0::3], [], messages[1::3], messages[2::3]):
        view = run_batch_and_crash(broker, view_class, batch, data_dir)
    columns = run_sql(data_dir, spec_sql(job)).column_names
    assert_matches_spec(view.read().select(*columns), job, data_dir)


def test_late_page_view_merges_two_visits_across_midnight(broker):
    def make_event(offset_minutes: int) -> dict:
        payload = {
            "ts": MIDNIGHT_MS + offset_minutes * MINUTE_MS,
            "userId": 1,
            "page": "NextSong",
        }
        return message(PAGE_VIEWS.topic, payload, MIDNIGHT_MS + HOUR_MS)

    assert (
        run_batch_and_crash(broker, UserVisits, [make_event(-20), make_event(40)])
        .read()
        .count()
        == 2
    )
    merged_df = run_batch_and_crash(broker, UserVisits, [make_event(10)]).read()
    assert rows(merged_df) == [
        (1, MIDNIGHT_MS - 20 * MINUTE_MS, MIDNIGHT_MS + 40 * MINUTE_MS, 3, 3)
    ]


def test_multi_day_visit_merges_into_one_row_without_rewriting_files(broker):
    def make_event(ts: int) -> dict:
        return message(PAGE_VIEWS.topic, {"ts": ts, "userId": 1}, ts)

    timestamps = range(NOON_MS, NOON_MS + 3 * DAY_MS + 1, 30 * MINUTE_MS)
    initial_files = (
        run_batch_and_crash(broker, UserVisits, [*map(make_event, timestamps[::2])])
        .read()
        .inputFiles()
    )
    visits_df = run_batch_and_crash(
        broker, UserVisits, [*map(make_event, timestamps[1::2])]
    ).read()
    assert rows(visits_df) == [(1, timestamps[0], timestamps[-1], len(timestamps), 0)]
    assert set(initial_files) < set(visits_df.inputFiles())


def test_login_joins_with_early_and_late_arriving_listens(broker):
    login_ts = MIDNIGHT_MS - MINUTE_MS

    def make_event(feed, offset_ms: int, arrival_ts: int) -> dict:
        payload = {
            "ts": login_ts + offset_ms,
            "userId": 1,
            "sessionId": 2,
            "success": True,
        }
        return message(feed.topic, payload, arrival_ts)

    steps = [
        (
            [
                make_event(LISTENS, delay, MIDNIGHT_MS)
                for delay in (-1, 600_000, 600_001)
            ],
            [],
        ),
        ([make_event(LOGINS, 0, MIDNIGHT_MS + DAY_MS)], [(1, 2, login_ts, 1, 600_000)]),
        (
            [make_event(LISTENS, 90_000, MIDNIGHT_MS + 90 * DAY_MS)] * 2,
            [(1, 2, login_ts, 2, 90_000)],
        ),
    ]
    for batch, expected in steps:
        assert (
            rows(run_batch_and_crash(broker, LoginToListen, batch).read()) == expected
        )


def test_alert_is_retracted_when_late_successes_lower_error_rate(broker):
    steps = [
        ([500, 503], [(2, 2)]),
        ([200] * 38, [(40, 2)]),
        ([200], []),
        ([500], [(42, 3)]),
    ]
    for statuses, expected in steps:
        batch = [
            message(PAGE_VIEWS.topic, {"ts": NOON_MS, "status": status})
            for status in statuses
        ]
        alerts_df = run_batch_and_crash(broker, ErrorAlerts, batch).read()
        assert rows(alerts_df.select("n_requests", "n_errors")) == expected


def test_totals_stream_from_landed_table_and_count_replayed_batch_once(broker, lake):
    def make_listen(user_id: int, ts: int, song: str) -> dict:
        payload = {
            "ts": ts,
            "userId": user_id,
            "artist": "Ada",
            "song": song,
            "duration": 10,
        }
        return message(LISTENS.topic, payload)

    first_batch = [make_listen(1, NOON_MS, "New"), make_listen(2, -5, "Lost")]
    for batch in (first_batch, [make_listen(1, 7, "Old")], [make_listen(1, 8, "")]):
        broker.send(*batch)
        land_feeds(broker.app, [LISTENS])
        totals = run_batch_and_crash(broker, UserTotals, [])
    assert rows(totals.read()) == [
        (1, 3, 30.0, NOON_MS, "Ada", "New"),
        (2, 1, 10.0, None, None, None),
    ]


def test_heavy_hitter_sketch_stays_within_size_and_error_bounds(broker, lake):
    rng = random.Random(4)
    n_counters = 9
    exact_counts = Counter()
    for top_song in ("early", "steady", "late"):
        songs = (
            [top_song] * 60
            + ["steady"] * 20
            + [f"{rng.randrange(50)}" for _ in range(100)]
        )
        exact_counts.update(songs)
        batch = [
            message(LISTENS.topic, {"artist": "Ada", "song": song}) for song in songs
        ]
        view = run_batch_and_crash(
            broker, lambda _: HeavyHitterSongs(lake, n_counters), batch
        )
        assert view.table.read().count() <= n_counters + 1

    result_rows = view.read().collect()
    assert {row.total_plays for row in result_rows} == {exact_counts.total()}
    estimates = Counter({row.song: row.plays for row in result_rows})
    for song, plays in exact_counts.items():
        assert 0 <= plays - estimates[song] <= exact_counts.total() / (n_counters + 1)


@pytest.mark.parametrize("view_class", [ErrorAlerts, UserVisits])
def test_view_can_start_from_latest_offset(lake, tmp_path, view_class):
    broker = FakeBroker(lake, tmp_path / "inbox", starting="latest")
    for ts in (NOON_MS, MIDNIGHT_MS):
        error_payload = {"ts": ts, "userId": 1, "status": 500}
        broker.send(*(message(PAGE_VIEWS.topic, error_payload, ts) for _ in range(2)))
        run_streams([view_class(lake).start(broker.app)])
    assert view_class(lake).read().count() == 1


def test_totals_count_backfilled_rows_and_compacted_rows_once(spark, broker, lake):
    def refresh_play_counts() -> list[tuple]:
        run_streams([UserTotals(lake).start(broker.app)])
        return rows(UserTotals(lake).read().select("userid", "plays"))

    for user_id in (1, 2):
        timestamps = (NOON_MS, NOON_MS + user_id * HOUR_MS)
        broker.send(
            *(
                message(LISTENS.topic, {"ts": ts, "userId": user_id})
                for ts in timestamps
            )
        )
        land_feeds(broker.app, [LISTENS])
    assert refresh_play_counts() == [(1, 2), (2, 2)]
    compact(lake.landed(LISTENS))
    backfill(
        make_df(spark, LISTENS.topic, [{"ts": NOON_MS + HOUR_MS, "userid": 3}]),
        lake.landed(LISTENS),
    )
    assert refresh_play_counts() == [(1, 1), (2, 2), (3, 1)]


def test_batch_cost_does_not_grow_with_table_size(spark, lake, tmp_path, monkeypatch):
    n_batches = 2 * (MAX_WRITES + 1)
    rows_read = defaultdict(list)
    original_scan = VersionedTable.scan

    def count_rows(directory: Path) -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in directory.rglob("part-*")
        )

    def counting_scan(table, writes):
        rows_read[table.path].append(
            sum(count_rows(Path(table.path, w.folder)) for w in writes)
        )
        return original_scan(table, writes)

    def stream_one_file_per_batch(spark, *_):
        reader = spark.readStream.schema(LISTENS.history_schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path / "listens"))

    monkeypatch.setattr(VersionedTable, "scan", counting_scan)
    monkeypatch.setattr(
        "tonelake.streaming.views.user_totals.follow_feed", stream_one_file_per_batch
    )
    users_df = spark.range(n_batches, numPartitions=n_batches).toDF("userid")
    users_df.write.parquet(str(tmp_path / "listens"))
    broker = FakeBroker(lake, tmp_path / "inbox", max_files_per_batch=1)
    for user_id in range(n_batches):
        event = {
            "ts": NOON_MS,
            "userId": user_id,
            "sessionId": user_id,
            "artist": "Ada",
            "success": True,
        }
        broker.send(
            *(message(feed.topic, event) for feed in (LISTENS, LOGINS, PAGE_VIEWS))
        )
    history_dir = write_data_dir(
        tmp_path / "history", listen_events=[{"userid": -n} for n in range(50)]
    )

    view_classes = (
        UniqueListens,
        LoginToListen,
        ArtistDiscoveries,
        UserProfiles,
        UserTotals,
    )
    views = [view_class(lake) for view_class in view_classes]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        run_streams(queries := [view.start(broker.app, history_dir) for view in views])
    assert list(rows_read.values()) == [[MAX_WRITES + 1] * 2] * len(views)
    assert (
        max(map(count_rows, Path(lake.path("tables")).glob("*/write=*")))
        == MAX_WRITES + 1
    )
    assert all(
        p.numInputRows <= 6 for query in queries for p in query.recentProgress[1:]
    )
    assert [view.read().count() for view in views] == [n_batches] * len(views)
