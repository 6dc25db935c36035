"""Account takeover detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LOGINS, PAGE_VIEWS
from tonelake.functions.events import (
    great_circle_km,
    has_valid_coordinates,
    has_valid_ts_and_fields,
)
from tonelake.functions.numbers import floor_div
from tonelake.functions.times import MINUTE_MS, utc_date
from tonelake.operators.sequences import Sequences, merge_spans
from tonelake.sources.tables import read_feed

BURST_GAP_MS = 5 * MINUTE_MS
BURST_FAILURES = 5
IMPOSSIBLE_TRAVEL_WINDOW_MS = 30 * MINUTE_MS
IMPOSSIBLE_TRAVEL_KM = 500


def failed_login_bursts(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = BURST_GAP_MS,
    min_failures: int = BURST_FAILURES,
) -> DataFrame:
    """Find bursts of at least `min_failures` failed logins, each within `gap_ms` of the previous.

    `then_succeeded` is true if a login succeeded within `gap_ms` after the last failure.
    """
    attempts = read_feed(spark, data_dir, LOGINS).filter(
        has_valid_ts_and_fields("userid")
    )
    failures = attempts.filter(~F.col("success")).select("userid", "ts").distinct()
    columns = ["userid", "start_ts", "end_ts", "n_failures"]
    failure_spans = failures.select("userid", "ts", "ts", F.lit(1)).toDF(*columns)
    merged_spans = merge_spans(failure_spans, ["userid"], gap_ms, "n_failures")
    bursts = merged_spans.filter(F.col("n_failures") >= min_failures)

    # The interval after a burst covers the end of one `gap_ms` time bucket and the start of the
    # next, so a burst only needs comparing with the first and last success in each bucket.
    by_bucket = attempts.filter("success").groupBy(
        "userid", floor_div("ts", gap_ms).alias("slot")
    )
    successes = by_bucket.agg(F.array(F.min("ts"), F.max("ts")).alias("times"))
    end_ts = F.col("end_ts")
    end_bucket = floor_div("end_ts", gap_ms)
    burst_buckets = bursts.withColumn(
        "slot", F.explode(F.array(end_bucket, end_bucket + 1))
    )
    has_success = F.exists("times", lambda ts: ts.between(end_ts, end_ts + gap_ms))
    by_burst = burst_buckets.join(successes, ["userid", "slot"], "left").groupBy(
        *columns
    )
    return by_burst.agg(F.bool_or(has_success.eqNullSafe(True)).alias("then_succeeded"))


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    within_ms: int = IMPOSSIBLE_TRAVEL_WINDOW_MS,
    threshold_km: float = IMPOSSIBLE_TRAVEL_KM,
) -> DataFrame:
    """Count consecutive requests over `threshold_km` and at most `within_ms` apart, per user and day.

    Coordinates (0, 0) are ignored because devices report them when they have no location fix.
    """
    has_location = has_valid_coordinates() & ((F.col("lat") != 0) | (F.col("lon") != 0))
    views = read_feed(spark, data_dir, PAGE_VIEWS).filter(
        has_valid_ts_and_fields("userid") & has_location
    )
    columns = ["userid", "ts", "lat", "lon"]
    view_pairs = Sequences.of(views.select(*columns), *columns).with_previous()
    km = great_circle_km(
        F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")
    )
    jumps = view_pairs.filter(
        (F.col("ts") - F.col("previous.ts") <= within_ms) & (km > threshold_km)
    )
    by_user_day = jumps.groupBy("userid", utc_date().alias("event_date"))
    return by_user_day.agg(F.count("*").alias("n_jumps"), F.max(km).alias("max_km"))
