"""Playback reports: skip rates, song feedback and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, PAGE_VIEWS
from tonelake.functions.events import (
    REACTION_PAGES,
    SONG_KEY,
    has_valid_ts_and_fields,
    plausible_duration,
)
from tonelake.functions.numbers import floor_div
from tonelake.functions.times import SECOND_MS, is_valid_time
from tonelake.operators.rows import distinct_events, union_all
from tonelake.operators.sequences import Running, Sequences
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import stage

SKIP_WITHIN_MS = 30 * SECOND_MS
REACTION_GRACE_MS = 60 * SECOND_MS
_HOUR_SECONDS = 3600


def session_plays(listens: DataFrame) -> DataFrame:
    """Select `sessionid`, `ts`, `artist` and `song` where all are present and valid."""
    return listens.filter(has_valid_ts_and_fields("sessionid", *SONG_KEY)).select(
        "sessionid", "ts", *SONG_KEY
    )


def _union_plays_first(plays: DataFrame, other_events: DataFrame) -> DataFrame:
    """Union plays with other events, adding a `place` tiebreaker that sorts plays first."""
    tiebreaker = F.when(F.isnotnull("song"), F.hash(*SONG_KEY)).otherwise(1 << 31)
    return union_all([plays, other_events]).withColumn("place", tiebreaker)


def song_skip_rates(
    spark: SparkSession, data_dir: str, skip_within_ms: int = SKIP_WITHIN_MS
) -> DataFrame:
    """Estimate each song's skip rate.

    A play is a skip if the session's next song starts within `skip_within_ms` (30 seconds by
    default). A session's last play has no known outcome and is excluded from the rate.
    """
    # Emit a marker 1 ms before each play. A reverse running minimum then gives the next start
    # time without requiring plays with the same timestamp to share a partition.
    plays = session_plays(read_feed(spark, data_dir, LISTENS))
    start_markers = plays.select(
        "sessionid", (F.col("ts") - 1).alias("ts"), F.col("ts").alias("next_ts")
    )
    sessions = Sequences.of(
        _union_plays_first(plays, start_markers), "sessionid", "ts", "place"
    )
    backfilled = sessions.with_running(
        {"next_start": Running.min("next_ts")}, descending=True
    )
    plays_with_next = backfilled.filter(F.isnull("next_ts"))
    played_ms = F.col("next_start") - F.col("ts")
    counts = plays_with_next.groupBy(*SONG_KEY).agg(
        F.count("*").alias("plays"),
        F.count(played_ms).alias("n_followed"),
        F.count_if(played_ms < skip_within_ms).alias("n_skipped"),
    )
    return counts.withColumn("skip_rate", F.try_divide("n_skipped", "n_followed"))


def song_feedback(
    spark: SparkSession, data_dir: str, grace_ms: int = REACTION_GRACE_MS
) -> DataFrame:
    """Attribute each like, dislike and save to the song that was playing in its session.

    Reactions do not identify a song, so each is attributed to the most recently started one,
    unless it ended more than `grace_ms` earlier. Unknown durations are treated as zero. Ties on
    start time resolve to the last song by artist and title. `approval` is
    likes / (likes + dislikes).
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(
        has_valid_ts_and_fields("sessionid", *SONG_KEY)
    )
    length_ms = F.zeroifnull(F.max(plausible_duration())) * SECOND_MS
    plays = listens.groupBy("sessionid", "ts", *SONG_KEY).agg(
        length_ms.alias("length_ms")
    )
    views = read_feed(spark, data_dir, PAGE_VIEWS).filter(
        has_valid_ts_and_fields("sessionid")
    )
    page = F.col("page")
    reactions = views.filter(page.isin(*REACTION_PAGES.values())).select(
        "sessionid", "ts", "page"
    )
    last_play = Running.max(
        F.when(page.isNull(), F.struct("ts", *SONG_KEY, "length_ms"))
    )
    sessions = Sequences.of(
        stage(_union_plays_first(plays, reactions)), "sessionid", "ts", "place"
    )
    is_playing = (
        F.col("ts") - F.col("playing.ts") <= F.col("playing.length_ms") + grace_ms
    )
    attributed = sessions.with_running({"playing": last_play}).filter(is_playing)
    counts = attributed.groupBy(
        *(F.ifnull(name, f"playing.{name}").alias(name) for name in SONG_KEY)
    ).agg(
        F.count_if(page.isNull()).alias("plays"),
        *(
            F.count_if(page == page_name).alias(name)
            for name, page_name in REACTION_PAGES.items()
        ),
    )
    return counts.withColumn(
        "approval", F.try_divide("likes", F.col("likes") + F.col("dislikes"))
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hour's peak concurrent plays and the time of the peak, for capacity planning.

    Play starts (+1) and ends (-1) are pre-aggregated per second, so the running total processes
    at most 3,600 rows per hour regardless of play volume.
    """
    listens = read_feed(spark, data_dir, LISTENS)
    valid_listens = listens.filter(is_valid_time() & plausible_duration().isNotNull())
    start = floor_div("ts", SECOND_MS)
    plays = distinct_events(
        valid_listens, start.alias("start"), (start + F.ceil("duration")).alias("end")
    )

    # Emit a zero delta at each hour boundary so plays carried over from earlier hours are counted.
    next_hour = (floor_div("start", _HOUR_SECONDS) + 1) * _HOUR_SECONDS
    endpoints = F.array("start", "end")
    hour_boundaries = F.sequence(next_hour, "end", F.lit(_HOUR_SECONDS))
    seconds = F.when(
        next_hour < F.col("end"), F.concat(endpoints, hour_boundaries)
    ).otherwise(endpoints)
    markers = plays.select(F.posexplode(seconds).alias("mark", "second"))
    delta = F.when(F.col("mark") == 0, 1).when(F.col("mark") == 1, -1).otherwise(0)
    deltas = markers.groupBy("second").agg(F.sum(delta).alias("change"))

    timeline = Sequences.in_slices(deltas, [], "second", _HOUR_SECONDS)
    concurrency = timeline.with_running({"playing": Running.sum("change")})
    hour_start = F.timestamp_seconds(floor_div("second", _HOUR_SECONDS) * _HOUR_SECONDS)
    first_peak = F.min(F.struct(-F.col("playing"), "second"))["second"]
    active_hours = concurrency.filter(F.col("playing") > 0).groupBy(
        hour_start.alias("hour_start")
    )
    return active_hours.agg(
        F.max("playing").alias("peak_plays"),
        F.timestamp_seconds(first_peak).alias("peak_time"),
    )
