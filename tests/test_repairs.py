"""Test that only unambiguous quarantined messages are repaired, and verify ingestion completeness.

The malformed payloads are synthetic test data.
"""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import NOON_MS, FakeBroker, make_df, message, rows
from tonelake.feeds import LISTENS, LOGINS
from tonelake.functions.times import HOUR_MS, WEEK_MS
from tonelake.plans.audits.completeness import compare_with_messages
from tonelake.plans.maintenance.repairs import repair_messages
from tonelake.sources.inbox import write_to_inbox
from tonelake.streaming.ingest import land_feeds
from tonelake.streaming.quarantine import land_validated, quarantine_table

REPAIRABLE = [
    ({"ts": "2025-10-28T12:00:00Z"}, {"ts": NOON_MS}),
    ({"ts": "2025-10-28T12:00:00.25Z"}, {"ts": NOON_MS + 250}),
    ({"ts": NOON_MS + 0.75}, {"ts": NOON_MS}),
    ({"ts": NOON_MS * 1000 + 999}, {"ts": NOON_MS}),
    ({"ts": f"{NOON_MS}", "userId": "", "city": ""}, {"ts": NOON_MS, "city": ""}),
    ({"ts": NOON_MS, "userId": "7", "other": 1}, {"ts": NOON_MS, "userId": 7}),
    (
        {"ts": NOON_MS, "success": "false", "zip": "007"},
        {"ts": NOON_MS, "success": False, "zip": "007"},
    ),
    ({"ts": NOON_MS, "lat": "-1.5"}, {"ts": NOON_MS, "lat": -1.5}),
]
UNREPAIRABLE = [
    None,
    b'{"ts": 17',
    {},
    {"ts": ""},
    {"ts": "2025-10-28T12:00:00"},
    {"ts": "2025-02-30T12:00:00Z"},
    {"ts": 2**63 - 1},
    {"ts": (NOON_MS - 2 * WEEK_MS) * 1000},
    {"ts": NOON_MS, "userId": "seven"},
    {"ts": NOON_MS, "userId": 7.5},
    {"ts": NOON_MS, "sessionId": 2**40},
    {"ts": NOON_MS, "success": "yes"},
    {"ts": NOON_MS, "lat": "NaN"},
    {"ts": NOON_MS, "lat": "1e999"},
]


@pytest.fixture
def broker(lake, tmp_path) -> FakeBroker:
    return FakeBroker(lake, tmp_path / "inbox")


def test_repairs_only_unambiguous_messages(spark):
    payloads = [malformed for malformed, _ in REPAIRABLE] + UNREPAIRABLE
    messages = make_df(
        spark,
        "topic_messages",
        [message(LOGINS.topic, payload) for payload in payloads],
    )
    repaired = rows(repair_messages(messages, LOGINS).select("msg_offset", "msg_value"))
    assert [json.loads(value) for _, value in repaired] == [
        expected for _, expected in REPAIRABLE
    ]


def test_repaired_messages_are_ingested_on_redelivery(broker, lake):
    broker.send(*(message(LOGINS.topic, malformed) for malformed, _ in REPAIRABLE))
    land_validated(broker.app, [LOGINS])
    assert lake.landed(LOGINS).read().isEmpty()

    write_to_inbox(
        repair_messages(quarantine_table(lake).read(), LOGINS), str(broker.folder)
    )
    land_validated(broker.app, [LOGINS])
    landed = lake.landed(LOGINS).read().select("ts")
    assert rows(landed) == sorted((expected["ts"],) for _, expected in REPAIRABLE)
    assert quarantine_table(lake).read().count() == len(REPAIRABLE)


def test_hours_with_missing_extra_changed_or_swapped_rows_are_incomplete(
    spark, broker, lake
):
    def make_listen_messages(songs_by_hour: list[str]) -> list[dict]:
        return [
            message(LISTENS.topic, {"ts": NOON_MS + hour * HOUR_MS, "song": song})
            for hour, songs in enumerate(songs_by_hour)
            for song in songs
        ] + [message(LISTENS.topic, None)]

    broker.send(*make_listen_messages(["aab", "a", "a", "b", "aa", "aa"]))
    land_feeds(broker.app, [LISTENS])
    messages = make_df(
        spark,
        "topic_messages",
        make_listen_messages(["aba", "aa", "", "a", "ab", "bb", "a"]),
    )
    hourly_report = compare_with_messages(lake, messages)
    assert rows(hourly_report.filter("is_complete").select("hour")) == [(12,), (None,)]
    incomplete = hourly_report.filter(~F.col("is_complete")).select(
        "hour", "n_sent", "n_landed"
    )
    assert rows(incomplete) == [
        (13, 2, 1),
        (14, 0, 1),
        (15, 1, 1),
        (16, 2, 2),
        (17, 2, 2),
        (18, 1, 0),
    ]
