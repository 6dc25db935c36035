"""Generate a small edge-case dataset with many ties, boundary values, nulls and duplicates.

All data, including the corrupted payloads, is synthetic.
"""

import random
from datetime import datetime
from pathlib import Path

from tests.support import format_dump_line, message, ms_to_datetime, write_data_dir
from tonelake.feeds import FEEDS, LISTENS, Feed
from tonelake.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms

MIDNIGHT_MS = epoch_ms(datetime(2025, 11, 1))

_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -1500,
    MIDNIGHT_MS // 1000,
    MIDNIGHT_MS * 1000,
    2**63 - 1,
    -(2**63),
]
_FIELD_VALUES = {
    "sessionId": [1, 1, 1, 2, 2, 3, 4, 5, 6, 2**40, None],
    "userId": [1, 1, 1, 2, 2, 3, 4, 2**40, None],
    "itemInSession": [0, 1, 2, None],
    "page": [
        *["NextSong"] * 4,
        *["Home", "Roll Advert", "Upgrade", "Submit Upgrade", " submit UPGRADE "],
        *["Submit Downgrade", "submit cancel", "", None],
    ],
    "status": [200, 200, 200, 307, 400, 499, 500, 599, 600, None],
    "level": [
        "free",
        "free",
        "paid",
        "paid",
        " Paid ",
        "FREE",
        "\tfree",
        "gold",
        "",
        None,
    ],
    "city": ["Alba", "alba", "Brill", "", None],
    "zip": ["01234", "99999", None],
    "state": ["AA", "BB", None],
    "userAgent": ["App (Phone; 9)", '"App ( TV )"', "App (Car", "App ()", "cli", None],
    "lon": [0.0, -0.0, 10.0, 10.5, -170.0, 180.0, 180.5, None],
    "lat": [0.0, 45.0, -45.0, 90.0, -90.5, None],
    "lastName": ["Ames", "Zola", "", None],
    "firstName": ["Kim", "Émile", None],
    "gender": ["F", "M", "x ", None],
    "registration": [
        MIDNIGHT_MS - 40 * DAY_MS,
        MIDNIGHT_MS - 3 * DAY_MS,
        MIDNIGHT_MS + DAY_MS,
        -5,
        None,
    ],
    "success": [True, False, False, None],
    "artist": [
        "Ada",
        "Ada",
        "ADA ",
        "Bo  Li",
        "bo li",
        "Cy",
        "Zoë",
        "～",
        "🎵",
        "",
        " ",
        None,
    ],
    "song": ["One", "One", "one", 'Two, "live"\\', "", None],
    "duration": [0.0, -3.0, 0.2, 30.0, 300.0, 300.5, 3600.0, 7200.0, 86400.5, None],
    "auth": ["Logged In", None],
    "method": ["GET", "PUT"],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b'[{"ts": 1}]',
    b'{"ts": 1, "userId": 7',
    b'{"ts": 1, "page": "Ho',
    b"\xff\r\n",
    b'{"ts": 1.5, "userId": 7}',
    b'{"ts": "2025-11-01T00:00:01.5Z", "userId": "", "status": "200", "lat": "-1.5e1"}',
    b'{"ts": "2025-02-30T00:00:00Z", "sessionId": "3000000000"}',
    b'{"ts": 5, "userId": "7", "zip": 2134, "success": "true", "duration": "NaN"}',
    b' {"ts": 5,\r\n "city": "A\xff?", "TS": 6, "more": {"ts": 7}, "tags": []}\n',
]
_PATHS = [
    "/top.parquet",
    "/b/x",
    "/bronze/t/a.parquet",
    "/bronze/t/b.parquet",
    "/bronze/t/.b.parquet",
    "/bronze/t/c.PARQUET",
    "/bronze/t/_tmp/a.parquet",
    "/bronze/t/_tmp/b.parquet",
    "/bronze/t/date=é 1/a.parquet",
    "/bronze/t/date=é 1/b.parquet",
    "/bronze/t/date=é 1/c.parquet",
    "/bronze/t/date=2025-10-31/hour=23/a.parquet",
    "/bronze/t/date=2025-10-31/hour=3/a.parquet",
    "/bronze/t/date=2025-10-31/hour=3/b.parquet",
    "/bronze/t/date=2025-11-02/hour=0/a.parquet",
    "/bronze/t/date=2025-13-01/hour=0/a.parquet",
    "/bronze//a.parquet",
    "//a/b",
    "relative/a",
    "bare",
]


def _random_timestamp(rng: random.Random) -> int | None:
    """Sample a timestamp from a grid so gaps often equal a threshold or exceed it by 1 ms."""
    if rng.random() < 0.05:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    day_offset = rng.choice([0] * 12 + [-1, -2, -6, -7, -8, -27, -28])
    jitter = rng.choice([0, 0, 0, 1, -1, 30_000])
    return (
        MIDNIGHT_MS + day_offset * DAY_MS + rng.randint(-9, 9) * 5 * MINUTE_MS + jitter
    )


def _generate_events(rng: random.Random, feed: Feed, count: int) -> list[dict]:
    choices = {name: _FIELD_VALUES[name] for name in feed.schema.names if name != "ts"}
    events = [
        {"ts": _random_timestamp(rng)}
        | {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    duplicates = rng.choices(events, k=count // 10)
    near_duplicates = [
        event | {"gender": "changed"} for event in rng.choices(events, k=count // 10)
    ]
    return events + duplicates + near_duplicates + [{}, {}]


def generate_edge_case_messages(seed: int) -> list[dict]:
    """Generate out-of-order messages for every feed and one unknown topic."""
    rng = random.Random(seed)
    delays = [
        0,
        0,
        0.5,
        900,
        HOUR_MS,
        HOUR_MS + 1,
        -HOUR_MS,
        -HOUR_MS - 1,
        DAY_MS,
        DAY_MS + 1,
    ]
    records = [("stray", b"ping", MIDNIGHT_MS)] * 2
    for feed in FEEDS:
        records += [
            (feed.topic, payload, MIDNIGHT_MS) for payload in _MALFORMED_PAYLOADS
        ]
        for event in _generate_events(rng, feed, 250):
            event_ms = (
                MIDNIGHT_MS if event.get("ts") in _EDGE_CASE_TIMESTAMPS else event["ts"]
            )
            records.append((feed.topic, event, event_ms + rng.choice(delays)))
    rng.shuffle(records)

    keys = [None, b"", b"7", b"\xfe", b" #a,b "]
    offsets, messages = {}, []
    for topic, payload, arrival_ms in records:
        topic_partition = topic, rng.randrange(2)
        offsets[topic_partition] = offsets.get(topic_partition, 0) + rng.choice(
            [1] * 12 + [2, 63, 64, 65, 70_000]
        )
        position = {
            "msg_partition": topic_partition[1],
            "msg_offset": offsets[topic_partition],
        }
        messages.append(
            message(topic, payload, arrival_ms, msg_key=rng.choice(keys), **position)
        )
    return messages


def write_edge_case_data(data_dir: Path, seed: int) -> str:
    """Write all edge-case tables to `data_dir`."""
    rng = random.Random(-seed)
    tables = {
        feed.topic: [
            {k.lower(): v for k, v in event.items()}
            for event in _generate_events(rng, feed, 300)
        ]
        for feed in FEEDS
    }
    tables["status_change_events"].append({"userid": 4, "page": "Submit Cancel"})
    nan = float("nan")
    tables["listen_events"] += [
        {"ts": MIDNIGHT_MS, "userid": 9, "duration": nan, "lon": nan, "lat": 1.0},
        {"ts": MIDNIGHT_MS - 3 * DAY_MS, "userid": 9, "duration": 86400.0},
        {"ts": MIDNIGHT_MS, "city": "swapped", "zip": None},
        {"ts": MIDNIGHT_MS, "city": None, "zip": "swapped"},
    ]
    sizes = [0, 1, 2**27 - 1, 2**27]
    files = [
        {
            "file_path": path,
            "size_bytes": rng.choice(sizes),
            "modified_at": ms_to_datetime(MIDNIGHT_MS + n),
        }
        for n, path in enumerate(_PATHS)
    ]
    messages = generate_edge_case_messages(seed)
    listens = [msg for msg in messages if msg["topic"] == LISTENS.topic]
    dump_lines = [format_dump_line(msg["msg_key"], msg["msg_value"]) for msg in listens]
    tables["listen_archive"] = [
        {"dump_id": n % 3, "line_no": n, "csv_line": line}
        for n, line in enumerate(
            ["key,value", *dump_lines, max(dump_lines, key=len)[:-9]]
        )
    ]
    return write_data_dir(data_dir, topic_messages=messages, lake_files=files, **tables)
