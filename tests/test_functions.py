"""Tests for column expressions: payload decoding, event time and dump line parsing.

The corrupt payloads and dump lines are synthetic test data.
"""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import format_dump_line, make_df, message, rows
from tonelake.feeds import COMPACT_LISTENS, LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES
from tonelake.functions.numbers import ceil_div, fingerprint, floor_div
from tonelake.functions.payload import decode, rejection_reason, validate
from tonelake.functions.times import MIN_CALENDAR_MS, MAX_CALENDAR_MS, with_event_time
from tonelake.plans.maintenance.recovery import parse_dump_lines

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)

CONTEXT_FIELDS_TEMPLATE = (
    "level:string,itemInSession:{item},city:string,zip:string,state:string,userAgent:string,"
    "lon:{real},lat:{real},userId:{id},lastName:string,firstName:string,gender:string,"
    "registration:bigint"
)
NARROW_CONTEXT_FIELDS = CONTEXT_FIELDS_TEMPLATE.format(
    item="int", real="double", id="int"
)
REQUEST_FIELDS = f"ts:bigint,sessionId:int,page:string,auth:string,method:string,status:int,{NARROW_CONTEXT_FIELDS}"

# Each case is (login feed payload, expected non-null fields, expected quarantine reason).
PAYLOADS = [
    (b'{"ts":1,"success":true,"lon":1}', {"ts": 1, "success": True, "lon": 1.0}, None),
    (b'{"ts":1,"extra":{"userId":5}}', {"ts": 1}, None),
    (
        b'{"ts":1,"zip":2134,"city":[1,"a"]}',
        {"ts": 1, "zip": "2134", "city": '[1,"a"]'},
        None,
    ),
    (b'{"ts":1,"city":" A\xff\\u00e9 "}', {"ts": 1, "city": " A\ufffdé "}, None),
    (b"{'ts':1}", {"ts": 1}, None),
    (b'{"ts":1} and more', {"ts": 1}, None),
    (b'{"TS":1,"userid":7}', {}, "no_time"),
    (b"{}", {}, "no_time"),
    (b'{"ts":9223372036854775807}', {"ts": 2**63 - 1}, "no_time"),
    (b'{"ts":9223372036854775808,"zip":"a"}', {"zip": "a"}, "bad_field"),
    (b'{"ts":1,"userId":3000000000,"zip":"a"}', {"ts": 1, "zip": "a"}, "bad_field"),
    (b'{"ts":1,"userId":"","zip":"a"}', {"ts": 1, "zip": "a"}, "bad_field"),
    (b'{"ts":1,"userId":"7","zip":"a"}', {"ts": 1, "zip": "a"}, "bad_field"),
    (b'{"ts":1,"userId":{"ts":2},"zip":"a"}', {"ts": 1, "zip": "a"}, "bad_field"),
    (b'{"ts":1.5,"userId":7}', {"userId": 7}, "bad_field"),
    (b'{"ts":1,"success":"true"}', {"ts": 1}, "bad_field"),
    (b'{"ts":1,"lon":"NaN"}', {"ts": 1}, "bad_field"),
    (b'{"ts":1,"lon":1e999}', {"ts": 1}, "bad_field"),
    (b'{"ts":1,"userId":7', {}, "malformed"),
    (b'{"ts":1,"userId":"7","zip":"a', {}, "malformed"),
    (b'{"ts":1,"city":{"a"', {}, "malformed"),
    (b"not json", {}, "malformed"),
    (b'[{"ts":1}]', {}, "malformed"),
    (b"[]", {}, "malformed"),
    (b'""', {}, "malformed"),
    (b"null", {}, "malformed"),
    (b" \n", {}, "malformed"),
    (b"", {}, "empty"),
    (None, {}, "empty"),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark, "topic_messages", [message("any", payload) for payload in payloads]
    )


def non_null_fields(row) -> dict:
    return {name: value for name, value in row.asDict().items() if value is not None}


@pytest.mark.parametrize(
    ("feed", "expected"),
    [
        (PAGE_VIEWS, REQUEST_FIELDS),
        (STATUS_CHANGES, REQUEST_FIELDS),
        (LOGINS, f"ts:bigint,sessionId:int,{NARROW_CONTEXT_FIELDS},success:boolean"),
        (
            LISTENS,
            f"ts:bigint,sessionId:bigint,{CONTEXT_FIELDS_TEMPLATE.format(item='int', real='double', id='bigint')},"
            "success:boolean,artist:string,song:string,duration:double,auth:string,page:string,"
            "method:string,status:int",
        ),
        (
            COMPACT_LISTENS,
            "artist:string,song:string,duration:float,ts:bigint,sessionId:bigint,auth:string,"
            + CONTEXT_FIELDS_TEMPLATE.format(item="bigint", real="float", id="bigint"),
        ),
    ],
    ids=["page views", "status changes", "logins", "listens", "compact listens"],
)
def test_feed_schema_has_expected_names_types_and_order(feed, expected):
    assert feed.schema.simpleString() == f"struct<{expected}>"


def test_truncated_payloads_are_rejected_as_malformed(spark):
    payload = b'{"ts":1,"userId":"7","city":{"a":[{"b":"\\u00e9"}]},"lat":[1,{}],"success":true}'
    truncated_df = make_messages_df(
        spark, [payload[:length] for length in range(1, len(payload))]
    )
    assert not any(
        non_null_fields(row) for row in decode(truncated_df, LOGINS.schema).collect()
    )
    assert rows(truncated_df.select(rejection_reason(LOGINS.schema)).distinct()) == [
        ("malformed",)
    ]


def test_decode_nulls_invalid_fields_and_preserves_valid_fields(spark):
    payloads, expected_fields, _ = zip(*PAYLOADS)
    decoded = decode(make_messages_df(spark, payloads), LOGINS.schema).collect()
    assert [non_null_fields(row) for row in decoded] == list(expected_fields)


def test_validate_and_rejection_reason_return_first_matching_reason(spark):
    payloads, _, reasons = zip(*PAYLOADS)
    messages_df = make_messages_df(spark, payloads)
    assert (
        tuple(row.reason for row in validate(messages_df, LOGINS.schema).collect())
        == reasons
    )
    reason_rows = messages_df.select(rejection_reason(LOGINS.schema)).collect()
    assert tuple(row[0] for row in reason_rows) == reasons


def test_truncated_payloads_decode_to_null_rows(spark):
    payload = json.dumps(
        {"ts": 12, "userId": "x", "city": 'a"}é', "more": {"a": [1]}, "lon": 1.5}
    )
    truncated = [payload[:length].encode() for length in range(len(payload))]
    decoded = decode(make_messages_df(spark, truncated), LOGINS.schema).collect()
    assert [non_null_fields(row) for row in decoded] == [{}] * len(truncated)


@few_examples
@given(st.lists(st.binary() | st.text('{}[]":,ts1.\\ ').map(str.encode), min_size=20))
def test_arbitrary_bytes_decode_to_one_row_per_payload(spark, payloads):
    events_df = with_event_time(
        decode(make_messages_df(spark, payloads), LISTENS.schema)
    )
    assert len(rows(events_df)) == len(payloads)


def test_event_time_truncates_toward_zero_and_is_null_when_out_of_range(spark):
    expected = {
        1704070799999: (1704070799, "2024-01-01", 0),
        1704070800000: (1704070800, "2024-01-01", 1),
        -1: (0, "1970-01-01", 0),
        -1500: (-1, "1969-12-31", 23),
        1704067200: (1704067, "1970-01-20", 17),
        MIN_CALENDAR_MS: (MIN_CALENDAR_MS // 1000, "0001-01-01", 0),
        MAX_CALENDAR_MS: (MAX_CALENDAR_MS // 1000, "9999-12-31", 23),
    }
    invalid_timestamps = [
        None,
        MIN_CALENDAR_MS - 1,
        MAX_CALENDAR_MS + 1,
        2**63 - 1,
        -(2**63),
    ]
    expected |= dict.fromkeys(invalid_timestamps, (None, None, None))
    events_df = with_event_time(
        spark.createDataFrame([(ts,) for ts in expected], "ts bigint")
    )
    result = events_df.select(
        "ts", F.unix_seconds("event_time"), "date", "hour"
    ).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_integer_division_is_exact_for_negative_and_large_values(spark):
    numbers = [-8, -7, -1, 0, 1, 7, 8, 2**62 + 1]
    numbers_df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    result_df = numbers_df.select("n", floor_div("n", 7), ceil_div("n", 7))
    assert rows(result_df) == [(n, n // 7, -(-n // 7)) for n in numbers]


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    hashes_df = spark.createDataFrame(pairs, "x string, y string").select(
        fingerprint("x", "y")
    )
    assert len(set(rows(hashes_df))) == len(pairs)


def parse_lines(spark, lines):
    records = [
        {"dump_id": 1, "line_no": n, "csv_line": line} for n, line in enumerate(lines)
    ]
    return [
        row[2:]
        for row in rows(parse_dump_lines(make_df(spark, "listen_archive", records)))
    ]


cell_bytes = st.none() | st.binary() | st.text("\\'\",xn41\t\r\n%é").map(str.encode)


@few_examples
@given(st.lists(st.tuples(cell_bytes, cell_bytes), min_size=20))
def test_dump_lines_round_trip_exact_bytes(spark, pairs):
    parsed = parse_lines(
        spark, ["key,value", *(format_dump_line(*pair) for pair in pairs)]
    )
    assert parsed == [(*pair, None) for pair in pairs]


def test_long_dump_line_is_parsed_without_truncation(spark):
    value = b"\"\xc3\xa9\\'" * 40_000
    assert parse_lines(spark, [format_dump_line(b"1", value)]) == [(b"1", value, None)]


def test_truncated_and_malformed_dump_lines_are_flagged_as_corrupt(spark):
    valid_line = format_dump_line(b"7", b'{"a":"it\'s \xff","b":1}')
    truncated = [
        valid_line[:end]
        for end in range(len(valid_line))
        if valid_line[:end] != "b'7',"
    ]
    lines = [*truncated, "7,plain", r"b'\q',b''", r"b'\x4',b''", "b'1',b'2',b'3'"]
    assert parse_lines(spark, lines) == [(None, None, line) for line in lines]
