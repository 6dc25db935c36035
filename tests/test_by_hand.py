"""Tests that run jobs on small inputs and compare against hand-computed results.

The invalid timestamps and malformed payloads are synthetic.
"""

import pytest

from tests.support import (
    NOON_MS,
    assert_same_rows,
    message,
    ms_to_datetime,
    physical_plan,
    rows,
    write_data_dir,
)
from tonelake.catalog import all_jobs
from tonelake.feeds import LISTENS, LOGINS
from tonelake.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tonelake.storage.lake import Lake

JOBS = all_jobs()
UP = "Submit Upgrade"
DOWN = "Submit Downgrade"
CANCEL = "Submit Cancel"


def test_paid_periods_ignore_renewals_inconsistent_levels_and_invalid_timestamps(
    spark, tmp_path
):
    events_by_user = {
        1: [(0, UP), (0, UP), (2, UP), (3, DOWN), (4, CANCEL), (8, UP)],
        2: [(-NOON_MS / DAY_MS, UP), (4, UP), (30_000, DOWN)],
        3: [(1, DOWN), (2, " submit upgrade"), (2.25, CANCEL)],
        None: [(1, UP)],
    }
    changes = [
        {"userid": user_id, "ts": NOON_MS + round(day * DAY_MS), "page": page}
        for user_id, events in events_by_user.items()
        for day, page in events
    ]
    days = [*range(10)] * 20 + [-NOON_MS // DAY_MS + 1, 30_000]
    views = [
        {"userid": 2, "ts": NOON_MS + day * DAY_MS, "level": "free"} for day in days
    ]
    data_dir = write_data_dir(
        tmp_path, status_change_events=changes, page_view_events=views
    )
    expected = [
        (0, 4, 1, 0, 0.75),
        (1, 3, 0, 1, 0.75),
        (3, 2, 1, 0, 0.375),
        (5, 1, 0, 1, 0.375),
    ]
    assert_same_rows(JOBS["paid_period_survival"](spark, data_dir), expected)


@pytest.mark.parametrize(
    "daily_views",
    [
        [20] * 30 + [1_200] + [20] * 29,
        [round(2 * 1.1**day) for day in range(60)],
        [20] * 5 + [0] * 20 + [20] * 35,
    ],
    ids=["hot day", "growth", "outage"],
)
def test_paid_periods_cover_full_history_with_skewed_daily_volume(
    spark, tmp_path, daily_views
):
    events = [(1, 0, UP), (1, 3, DOWN), (2, 1, UP), (2, 400, DOWN)]
    changes = [
        {"userid": user_id, "ts": NOON_MS + day * DAY_MS, "page": page}
        for user_id, day, page in events
    ]
    days = [day for day, count in enumerate(daily_views) for _ in range(count)] + [
        60,
        400,
    ]
    views = [{"ts": NOON_MS + day * DAY_MS} for day in days]
    data_dir = write_data_dir(
        tmp_path, status_change_events=changes, page_view_events=views
    )
    expected = [(3, 2, 1, 0, 0.5), (58, 1, 0, 1, 0.5)]
    assert_same_rows(JOBS["paid_period_survival"](spark, data_dir), expected)


def test_reactions_are_attributed_only_within_playback_window(spark, tmp_path):
    plays = [(0, "One", 100.0), (0, "One", None), (500, "Two", -1.0)]
    reactions = [
        (-1, "Thumbs Up"),
        (0, "Thumbs Up"),
        (160, "Thumbs Down"),
        (161, "Thumbs Up"),
    ]
    reactions += [(560, "Add to Playlist"), (561, "Thumbs Up"), (90_000, "Thumbs Down")]
    listens = [
        {
            "sessionid": 1,
            "ts": NOON_MS + second * SECOND_MS,
            "artist": "Ada",
            "song": song,
            "duration": duration,
        }
        for second, song, duration in plays
    ]
    views = [
        {"sessionid": 1, "ts": NOON_MS + second * SECOND_MS, "page": page}
        for second, page in reactions
    ]
    data_dir = write_data_dir(tmp_path, listen_events=listens, page_view_events=views)
    expected = [("Ada", "One", 1, 1, 1, 0, 0.5), ("Ada", "Two", 1, 0, 0, 1, None)]
    assert rows(JOBS["song_feedback"](spark, data_dir)) == expected


def test_partition_loads_and_retention_peaks(spark, tmp_path):
    message_specs = [(0, b"a", 0), (0, b"a", 5), (0, None, 10), (1, b"bb", 11)]
    messages = [
        message(
            "t",
            b"1234",
            NOON_MS + minute * MINUTE_MS,
            msg_partition=partition,
            msg_key=key,
        )
        for partition, key, minute in message_specs
    ]
    data_dir = write_data_dir(tmp_path, topic_messages=messages)
    expected_loads = [("t", 0, 3, 14, "a", 2 / 3, 1.5), ("t", 1, 1, 6, "bb", 1.0, 0.5)]
    assert_same_rows(JOBS["topic_partition_balance"](spark, data_dir), expected_loads)
    expected_peak = ("t", 3, 15, (NOON_MS + 11 * MINUTE_MS) * 1000)
    assert rows(JOBS["topic_retention_peaks"](spark, data_dir)) == [expected_peak]


def test_invalid_timestamps_are_classified_by_fault_type(spark, tmp_path):
    timestamps = [
        NOON_MS,
        None,
        NOON_MS // 1000,
        NOON_MS * 1000,
        0,
        -2 * HOUR_MS,
        NOON_MS - 8 * DAY_MS,
        2 * NOON_MS,
    ]
    messages = [message(LISTENS.topic, {"ts": ts}) for ts in timestamps]
    faults_df = JOBS["suspect_event_times"](
        spark, write_data_dir(tmp_path, topic_messages=messages)
    )
    assert rows(faults_df.select("fault", "n_messages", "n_partitions")) == [
        ("far_future", 1, 1),
        ("far_past", 1, 1),
        ("in_microseconds", 1, 0),
        ("in_seconds", 1, 1),
        ("missing", 1, 0),
        ("unset_clock", 2, 2),
    ]


def test_lake_is_verified_repaired_and_rebuilt_at_target_path(spark, tmp_path):
    messages = [
        message(LISTENS.topic, {"ts": NOON_MS, "userId": 1}),
        message(LISTENS.topic, {"ts": NOON_MS + SECOND_MS, "userId": "2"}),
        message(LOGINS.topic, b"{cut"),
    ]
    data_dir = write_data_dir(tmp_path / "data", topic_messages=messages)
    assert rows(JOBS["landing_completeness"](spark, data_dir)) == [
        (LOGINS.topic, None, None, 1, 1, True),
        (LISTENS.topic, "2025-10-28", 12, 2, 2, True),
    ]
    repaired_df = JOBS["repair_quarantined_messages"](spark, data_dir)
    assert rows(repaired_df.select("reason", "ts", "userid")) == [
        ("bad_field", NOON_MS + SECOND_MS, 2)
    ]

    target_path = str(tmp_path / "rebuilt")
    assert rows(JOBS["rebuild_from_archive"](spark, data_dir, target=target_path)) == [
        (LOGINS.topic, None, 1, 0, None),
        (LISTENS.topic, "2025-10-28", 2, 1, (NOON_MS + SECOND_MS) * 1000),
    ]
    assert Lake(spark, target_path).landed(LISTENS).read().count() == 2


def test_partition_settling_time_uses_latest_file_mtime(spark, tmp_path):
    writes = [(12, 30), (12, 61), (13, 100), (14, 181), (15, 600)]
    files = [
        {
            "file_path": f"/bronze/events/t/date=2025-10-28/hour={hour}/{minute}.parquet",
            "size_bytes": 1,
            "modified_at": ms_to_datetime(NOON_MS + minute * MINUTE_MS),
        }
        for hour, minute in writes
    ]
    result_df = JOBS["partition_settling_times"](
        spark, write_data_dir(tmp_path, lake_files=files)
    )
    assert rows(result_df) == [("t", 0, 1, 0.25), ("t", 1, 2, 0.75), ("t", 6, 1, 1.0)]


def test_idle_topic_does_not_widen_preview_scan_of_active_topic(spark, tmp_path):
    active_messages = [
        message("busy", b"", NOON_MS + second * SECOND_MS) for second in range(5)
    ]
    data_dir = write_data_dir(
        tmp_path, topic_messages=[*active_messages, message("quiet", b"", 0)]
    )
    preview_df = JOBS["preview_latest_messages"](spark, data_dir, count=2)
    assert rows(preview_df.select("topic", "row_no")) == [
        ("busy", 1),
        ("busy", 2),
        ("quiet", 1),
    ]
    assert (
        physical_plan(preview_df).partition("Filter ((")[2].splitlines()[0].count(">=")
        == 2
    )


def test_cleaning_normalizes_values_and_accounts_for_every_row_after_rerun(
    spark, lake, tmp_path
):
    base_event = {"ts": NOON_MS, "sessionid": 1, "iteminsession": 0}
    listens = [
        base_event
        | {
            "artist": " Zoe\u0308  Ray",
            "level": "PAID",
            "state": "ny",
            "lon": 0.0,
            "lat": 0.0,
        },
        base_event
        | {
            "artist": "Zoë Ray",
            "level": "paid ",
            "state": "NY",
            "song": " ",
            "duration": -1.0,
        },
        base_event
        | {
            "artist": "Zoë Ray",
            "level": "paid",
            "state": "NY",
            "zip": "1",
            "lon": 181.0,
            "lat": 1.0,
        },
        base_event | {"ts": -1, "artist": " as it was"},
    ]
    data_dir = write_data_dir(tmp_path / "data", listen_events=listens)
    for _ in range(2):
        result_df = JOBS["clean_feed_tables"](spark, data_dir, lake.root)
    cleaned_df = result_df.select(
        "n_copies", "artist", "level", "state", "song", "lat", "duration"
    )
    assert rows(cleaned_df) == [
        (n, "Zoë Ray", "paid", "NY", None, None, None) for n in (1, 2)
    ]
    rejected_df = spark.read.parquet(lake.path("tables/clean/rejected"))
    assert rows(rejected_df.select("feed", "reason", "artist")) == [
        (LISTENS.topic, "no_time", " as it was")
    ]
