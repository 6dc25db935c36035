"""Check jobs with no exact SQL equivalent against brute force or their documented error bounds."""

import ast
import csv
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import write_edge_case_data
from tests.support import assert_same_rows, rows, run_sql
from tonelake.catalog import all_jobs

JOBS = all_jobs()
VALID_TS_FILTER = "ts BETWEEN 0 AND 253402300799999"
NULL = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def data_dir(request, test_data, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=3)
    return str(test_data / "sf0.01")


@pytest.fixture
def run(spark, data_dir):
    return lambda name: JOBS[name](spark, data_dir)


@pytest.fixture
def sql(data_dir):
    return lambda statement: rows(run_sql(data_dir, statement))


def drop_incomplete_records(records: list[tuple]) -> list[tuple]:
    return [record for record in records if None not in record]


def group_by_session(records: list[tuple]) -> list[list[tuple]]:
    return [
        list(events)
        for _, events in groupby(
            drop_incomplete_records(records), key=lambda event: event[0]
        )
    ]


def test_lake_inventory(run, sql):
    leaf_dirs = [
        f"bronze/events/{topic.replace('page_view_events', 'page_view_event')}"
        f"/date={day or NULL}/hour={NULL if hour is None else hour}"
        for topic, day, hour in sql(
            "SELECT DISTINCT topic, date, hour FROM {{decoded_events}}"
        )
    ]
    leaf_counts = Counter(
        leaf.rsplit("/", levels_up)[0] for leaf in leaf_dirs for levels_up in range(5)
    )
    child_counts = Counter(path.rpartition("/")[0] for path in leaf_counts)
    expected = [
        (path, child_counts[path], path in leaf_dirs, n)
        for path, n in leaf_counts.items()
    ]
    assert_same_rows(run("lake_inventory"), expected)


def test_compact_listen_table(run, sql):
    result = rows(run("compact_listen_table"))
    assert [row[:4] for row in result] == sql(
        "SELECT date, hour, count(*), count(DISTINCT userId) FROM {{decoded_events}} "
        "WHERE topic = 'listen_events' GROUP BY ALL"
    )
    assert max(row[4] for row in result) > 1
    assert {row[5] for row in result} == {1}


def test_read_live_broker(run, sql):
    result = run("read_live_broker")
    aggregations = [F.sum("n_messages"), F.min("first_offset"), F.max("last_offset")]
    assert rows(result.groupBy("topic", "msg_partition").agg(*aggregations)) == sql(
        "SELECT topic, msg_partition, count(*), min(msg_offset), max(msg_offset) "
        "FROM topic_messages GROUP BY ALL"
    )


def test_stream_progress_report(run, sql):
    report = run("stream_progress_report")
    first_batch = report.filter("batch_id = 0").select(
        "stream", F.col("n_rows") + F.col("backlog")
    )
    assert rows(first_batch) == sql(
        "SELECT 'bronze/' || topic, count(*) FROM {{wide_events}} GROUP BY 1"
    )
    assert report.filter("duration_ms > 0").count() >= 12


def test_listen_star_schema(run, sql):
    facts = run("listen_star_schema")
    listens = facts.drop("song_id", "place_id")
    assert_same_rows(
        listens,
        sql(
            f"SELECT {', '.join(listens.columns)} "
            f"FROM (SELECT DISTINCT * FROM listen_events) WHERE {VALID_TS_FILTER}"
        ),
    )
    for dimension_cols in (
        ["song_id", "artist", "song"],
        ["place_id", "state", "city", "zip"],
    ):
        key_pairs = {(row[0], row[1:]) for row in rows(facts.select(*dimension_cols))}
        assert (
            len(key_pairs) == len(dict(key_pairs)) == len(set(dict(key_pairs).values()))
        )
        assert None not in dict(key_pairs)


def test_approx_artist_listeners(run, sql):
    exact = sql(
        "SELECT artist, week, count(DISTINCT day), count(DISTINCT userid) FROM ("
        "SELECT *, epoch_ms(ts)::DATE AS day, date_trunc('week', day)::DATE AS week "
        f"FROM listen_events WHERE artist NOT NULL AND userid NOT NULL AND {VALID_TS_FILTER}"
        ") GROUP BY artist, ROLLUP (week)"
    )
    estimated = rows(run("approx_artist_listeners"))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= 0.05 * expected[3]
        for actual, expected in zip(estimated, exact)
    )


def test_approx_delay_quantiles(run, sql):
    delays = defaultdict(list)
    for topic, day, delay in sql(
        "SELECT topic, broker_time::DATE, arrival_ms - ts FROM {{wide_events}} WHERE "
        + VALID_TS_FILTER
    ):
        delays[topic, day].append(delay)
    result = rows(run("approx_delay_quantiles"))
    assert [row[:3] for row in result] == [
        (*key, len(values)) for key, values in delays.items()
    ]
    for topic, day, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            values = delays[topic, day]
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_approx_heavy_songs(run, sql):
    plays = sql(
        "SELECT artist, song FROM {{decoded_events}} WHERE topic = 'listen_events'"
    )
    exact_counts = Counter(drop_incomplete_records(plays))
    total = exact_counts.total()
    result = rows(run("approx_heavy_songs"))
    assert {song for song, n in exact_counts.items() if n >= 0.0015 * total} <= {
        r[:2] for r in result
    }
    for artist, song, estimate, total_plays in result:
        assert total_plays == total
        assert (
            0.001 * total
            <= estimate
            <= exact_counts[artist, song]
            <= estimate + 0.0005 * total
        )


def test_approx_lookalike_accounts(run, sql):
    listens = drop_incomplete_records(
        sql("SELECT userid, artist, song FROM listen_events")
    )
    songs_by_user = brute_force.group((row[0], row[1:]) for row in listens)
    pairs = brute_force.pairwise_overlaps(
        {user: songs for user, songs in songs_by_user.items() if len(songs) >= 10}
    )
    expected = {p for p in pairs if p[3] >= 0.6}
    actual = rows(run("approx_lookalike_accounts"))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected) > 0


def test_song_flow_rank(run, sql):
    plays = sql(
        f"SELECT DISTINCT sessionid, ts, artist, song FROM listen_events WHERE {VALID_TS_FILTER}"
    )
    sessions = [[play[2:] for play in session] for session in group_by_session(plays)]
    edges = [(a, b, 1) for session in sessions for a, b in pairwise(session) if a != b]
    scores = brute_force.page_rank(
        sorted({song for s in sessions for song in s}), edges
    )
    expected = [(*song, score) for song, score in scores.items()]
    assert_same_rows(run("song_flow_rank"), expected, tolerance=1e-7)


def test_linked_account_groups(run, sql):
    visits = sql(
        "SELECT DISTINCT sessionid, userid FROM page_view_events WHERE userid NOT NULL"
    )
    edges = [
        (a[1], b[1])
        for session in group_by_session(visits)
        for a, b in pairwise(session)
    ]
    groups = brute_force.connected_components({user for _, user in visits}, edges)
    sizes = Counter(groups.values())
    expected = [(user, group, sizes[group]) for user, group in groups.items()]
    assert_same_rows(run("linked_account_groups"), expected)


def test_upgrade_reach_probability(run, sql):
    page_views = sql(
        f"SELECT DISTINCT sessionid, ts, iteminsession, page FROM page_view_events WHERE {VALID_TS_FILTER}"
    )
    paths = [
        [view[3] for view in session] + [None]
        for session in group_by_session(page_views)
    ]
    edges = [(a, b, 1) for path in paths for a, b in pairwise(path)]
    transition_counts = Counter(edge[0] for edge in edges)
    probabilities = brute_force.reach_probability(edges, "Submit Upgrade")
    expected = [
        (page, transition_counts[page], probability)
        for page, probability in probabilities.items()
    ]
    assert_same_rows(run("upgrade_reach_probability"), expected)


def test_frequent_artist_sets(run, sql):
    listens = drop_incomplete_records(
        sql("SELECT artist, sessionid FROM listen_events")
    )
    n_baskets = len({session for _, session in listens})
    counts = brute_force.frequent_itemsets(
        brute_force.group(listens), max(10, n_baskets / 200)
    )
    expected = [
        ("|".join(s), len(s), n, n / n_baskets) for s, n in counts.items() if len(s) > 1
    ]
    assert_same_rows(run("frequent_artist_sets"), expected)


def test_recover_listens_from_archive(run, sql):
    types = {"sessionId": int, "itemInSession": int, "ts": int, "userId": int}
    types |= {"artist": str, "song": str, "duration": float | int}
    seen_keys = set(sql("SELECT sessionid, iteminsession, ts FROM listen_events"))
    expected = []
    for dump_id, line_no, line in sql("FROM listen_archive"):
        try:
            _, raw_payload = next(csv.reader([line], strict=True))
            payload = json.loads(ast.literal_eval(raw_payload).decode(errors="replace"))
            fields = [
                v if isinstance(v := payload.get(k), t) else None
                for k, t in types.items()
            ]
        except (csv.Error, ValueError, SyntaxError, AttributeError):
            continue
        if None not in (key := tuple(fields[:3])) and key not in seen_keys:
            seen_keys.add(key)
            expected.append((*fields, dump_id, line_no))
    assert expected
    assert_same_rows(run("recover_listens_from_archive"), expected)
