"""Tests for model quality on held-out data and behavior with insufficient training data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql, write_data_dir
from tonelake.feeds import LISTENS
from tonelake.functions.times import DAY_MS, HOUR_MS, WEEK_MS, epoch_ms
from tonelake.plans.models import DEFAULT_CUTOFF
from tonelake.plans.models.artists import frequent_artist_sets, recommend_artists
from tonelake.plans.models.propensity import predict_lapsed_users, predict_upgrades
from tonelake.plans.models.rhythms import forecast_hourly_listens, listener_segments
from tonelake.plans.models.songs import (
    embed_songs,
    nearest_songs,
    song_embeddings,
    song_graph,
)
from tonelake.sources.tables import read_feed, read_feeds

CUTOFF_MS = epoch_ms(DEFAULT_CUTOFF)
BEFORE_CUTOFF_FILTER = f"ts BETWEEN 0 AND {CUTOFF_MS - 1}"
NEXT_WEEK_FILTER = f"ts BETWEEN {CUTOFF_MS} AND {CUTOFF_MS + WEEK_MS - 1}"


@pytest.fixture(scope="module")
def large(test_data) -> str:
    return str(test_data / "sf0.1")


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large):
    pairs_sql = "SELECT DISTINCT userid, artist FROM listen_events WHERE userid || artist NOT NULL AND "
    train_pairs = rows(run_sql(large, pairs_sql + BEFORE_CUTOFF_FILTER))
    holdout_pairs = set(
        rows(run_sql(large, pairs_sql + f"ts BETWEEN {CUTOFF_MS} AND 253402300799999"))
    )
    history = brute_force.group(train_pairs)
    listener_counts = Counter(artist for _, artist in train_pairs)
    ranking = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        (u, a)
        for u in history
        for a in [a for a in ranking if a not in history[u]][:10]
    }

    result = rows(recommend_artists(spark, large))
    recommended = {(user, artist) for user, _, artist, _ in result}
    assert [row[:2] for row in result] == [
        (u, n) for u in sorted(history) for n in range(1, 11)
    ]
    assert len(recommended) == len(result)
    assert recommended.isdisjoint(train_pairs)
    assert all(a[3] >= b[3] for a, b in zip(result, result[1:]) if a[0] == b[0])
    assert len(recommended & holdout_pairs) >= 1.8 * len(baseline & holdout_pairs)


def test_lapse_predictions_meet_auc_threshold(spark, large):
    result = rows(predict_lapsed_users(spark, large))
    labels_sql = (
        f"SELECT userid, NOT bool_or({NEXT_WEEK_FILTER}) FROM page_view_events WHERE userid NOT NULL "
        f"GROUP BY userid HAVING bool_or({BEFORE_CUTOFF_FILTER})"
    )
    assert [row[:2] for row in result] == rows(run_sql(large, labels_sql))
    assert brute_force.area_under_curve([row[1:] for row in result]) >= 0.72


def test_upgrade_predictions_meet_auc_threshold(spark, large):
    result = rows(predict_upgrades(spark, large))
    labels_sql = (
        "SELECT userid, EXISTS (FROM status_change_events AS s WHERE s.userid = v.userid "
        f"AND s.page = 'Submit Upgrade' AND s.{NEXT_WEEK_FILTER}) FROM page_view_events AS v "
        f"WHERE userid NOT NULL AND level IN ('free', 'paid') AND {BEFORE_CUTOFF_FILTER} "
        "GROUP BY userid HAVING last(level ORDER BY ts, level) = 'free'"
    )
    assert [row[:2] for row in result] == rows(run_sql(large, labels_sql))
    assert brute_force.area_under_curve([row[1:] for row in result]) >= 0.65


def test_segments_have_low_within_cluster_variance(spark, large):
    result = np.array(rows(listener_segments(spark, large)))
    segments = result[:, 1].astype(int)
    shares = result[:, 2:]
    assert set(segments) == set(range(5))
    assert np.allclose(shares.sum(axis=1), 1)
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    total_sum_of_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
    assert ((shares - centroids[segments]) ** 2).sum() <= 0.55 * total_sum_of_squares


def test_forecast_beats_mean_baseline(spark, large):
    hourly_sql = f"SELECT ts // {HOUR_MS} - {CUTOFF_MS // HOUR_MS}, count(*) FROM listen_events GROUP BY 1"
    counts = Counter(dict(rows(run_sql(large, hourly_sql))))
    hour_starts, actual, forecast = map(
        np.array, zip(*rows(forecast_hourly_listens(spark, large)))
    )
    assert hour_starts.tolist() == [
        (CUTOFF_MS + hour * HOUR_MS) * 1000 for hour in range(168)
    ]
    assert actual.tolist() == [counts[hour] for hour in range(168)]
    baseline = np.mean([counts[hour] for hour in range(-504, 0)])
    assert np.abs(forecast - actual).mean() <= 0.75 * np.abs(baseline - actual).mean()


def test_forecast_ignores_outage(spark, tmp_path):
    hours = [hour for hour in range(-504, 0) if not -40 <= hour < -30]
    plays = [
        {"ts": CUTOFF_MS + hour * HOUR_MS}
        for hour in hours
        for _ in range(12 + hour % 24)
    ]
    result = rows(
        forecast_hourly_listens(spark, write_data_dir(tmp_path, listen_events=plays))
    )
    assert [row[2] for row in result] == pytest.approx(
        [12 + hour % 24 for hour in range(168)]
    )


def test_forecast_uses_fourth_week_and_ignores_outlier_timestamps(spark, tmp_path):
    plays = [
        {"ts": CUTOFF_MS + hour * HOUR_MS}
        for hour in [*range(-672, 0), *range(-672, -504)]
    ]
    plays += [{"ts": ts} for ts in (0, CUTOFF_MS // 1000, CUTOFF_MS - 40 * DAY_MS)]
    data_dir = write_data_dir(tmp_path, listen_events=plays)
    result = rows(forecast_hourly_listens(spark, data_dir, weekly_decay=0.5))
    assert [row[2] for row in result] == pytest.approx([(8 + 4 + 2 + 2 * 1) / 15] * 168)


def test_forecast_retains_history_despite_traffic_spike(spark, tmp_path):
    plays = [
        {"ts": CUTOFF_MS + hour * HOUR_MS}
        for hour in [*range(-1440, 0), *[-720] * 1_000]
    ]
    result = rows(
        forecast_hourly_listens(spark, write_data_dir(tmp_path, listen_events=plays))
    )
    off_peak_forecasts = [row[2] for hour, row in enumerate(result) if hour % 24]
    assert 0.5 < min(off_peak_forecasts) and max(off_peak_forecasts) < 2
    assert max(row[2] for row in result) < 20


def test_song_embeddings_predict_holdout_transitions(spark, large):
    listens_df = read_feed(spark, large, LISTENS)
    train_df = listens_df.filter(F.col("ts") < CUTOFF_MS)
    vectors = {row[:2]: np.array(row.vector) for row in embed_songs(train_df).collect()}
    songs_df, edges_df = song_graph(listens_df.filter(F.col("ts") >= CUTOFF_MS))
    node_vectors = {
        row.node: vectors[row[:2]] for row in songs_df.collect() if row[:2] in vectors
    }
    pairs = [
        (node_vectors[a], node_vectors[b])
        for a, b, _ in rows(edges_df)
        if a in node_vectors and b in node_vectors
    ]
    negatives = random.Random(1).sample([b for _, b in pairs], len(pairs))
    assert (
        np.mean([a @ b > a @ negative for (a, b), negative in zip(pairs, negatives)])
        >= 0.7
    )


@pytest.fixture(scope="module")
def past_only(spark, test_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("past")
    for name, events_df in read_feeds(spark, str(test_data / "sf0.01")).items():
        events_df.filter(F.col("ts") < CUTOFF_MS).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        predict_lapsed_users,
        predict_upgrades,
        forecast_hourly_listens,
        recommend_artists,
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, test_data, past_only, job):
    label_columns = ["lapsed", "upgraded", "actual_plays"]
    full_data_predictions_df = job(spark, str(test_data / "sf0.01")).drop(
        *label_columns
    )
    assert_same_rows(
        full_data_predictions_df, job(spark, past_only).drop(*label_columns)
    )


def test_models_handle_sparse_edge_case_input(spark, tmp_path):
    events = [
        {"userid": 1, "ts": CUTOFF_MS - 1, "level": "free", "artist": "Ada"},
        {"userid": 1, "ts": CUTOFF_MS + WEEK_MS, "level": "paid", "artist": "Later"},
        {"userid": 2, "ts": CUTOFF_MS - 2, "level": "free", "artist": "Ada"},
        {"userid": 2, "ts": CUTOFF_MS - 2, "level": "paid", "artist": "Bo"},
        {"userid": 2, "ts": CUTOFF_MS},
        {
            "userid": 3,
            "ts": CUTOFF_MS - DAY_MS,
            "registration": 2**63 - 1,
            "artist": "",
        },
        {"userid": 4, "ts": 2**63 - 1},
        {"userid": 4, "ts": -(2**63)},
        {},
    ]
    data_dir = write_data_dir(tmp_path, page_view_events=events, listen_events=events)
    expected_lapses = [(1, True, 0.5), (2, False, 0.5), (3, True, 0.5)]
    assert rows(predict_lapsed_users(spark, data_dir)) == expected_lapses
    assert rows(predict_upgrades(spark, data_dir)) == [(1, False, 0.5)]
    expected_recommendations = [
        (1, 1, "Bo"),
        (1, 2, ""),
        (2, 1, ""),
        (3, 1, "Ada"),
        (3, 2, "Bo"),
    ]
    assert (
        rows(recommend_artists(spark, data_dir).drop("score"))
        == expected_recommendations
    )
    assert [row[0] for row in rows(listener_segments(spark, data_dir))] == [1, 2, 3]
    assert all(
        0 <= row[2] < 2 for row in rows(forecast_hourly_listens(spark, data_dir))
    )


def test_nearest_songs_belong_to_same_cluster(spark, tmp_path):
    rng = random.Random(6)
    plays = [
        {
            "sessionid": session,
            "ts": position,
            "artist": f"Circle {session % 2}",
            "song": song,
        }
        for session in range(80)
        for position, song in enumerate(rng.sample("abcdef", 4))
    ]
    isolated_play = {"sessionid": 99, "ts": 0, "artist": "Solo", "song": "z"}
    embeddings_df = song_embeddings(
        spark, write_data_dir(tmp_path, listen_events=[*plays, isolated_play, {}])
    )
    assert (
        rows(nearest_songs(embeddings_df, "Circle 1", "a", 5).select("artist"))
        == [("Circle 1",)] * 5
    )
    assert not any(embeddings_df.filter("artist = 'Solo'").first().vector)
    with pytest.raises(LookupError):
        nearest_songs(embeddings_df, "Nobody", "a")


def test_frequent_artist_sets_require_min_support_of_ten_sessions(spark, tmp_path):
    baskets = [["b", "", "a|"]] * 10 + [["b", "rare", None]] * 9 + [["rare"]]
    plays = [
        {"sessionid": n, "artist": a}
        for n, basket in enumerate(baskets)
        for a in basket
    ]
    result_df = frequent_artist_sets(
        spark, write_data_dir(tmp_path, listen_events=plays * 2 + [{}])
    )
    expected_itemsets = [("a||b", 2), ("|a|", 2), ("|a||b", 3), ("|b", 2)]
    assert rows(result_df) == [(*itemset, 10, 0.5) for itemset in expected_itemsets]
