"""Audits of raw messages: payload profiling and missing, late or duplicate messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import FEED_TOPICS, FEEDS, LISTENS
from tonelake.functions.numbers import any_of
from tonelake.functions.payload import decode_fields
from tonelake.functions.text import decode_utf8
from tonelake.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    arrival_date,
    arrival_ms,
    is_valid_time,
    with_event_time,
)
from tonelake.operators.rows import top_per_group
from tonelake.operators.sequences import Running, Sequences
from tonelake.sources.messages import POSITION_COLUMNS
from tonelake.sources.tables import read_messages
from tonelake.storage.scratch import materialize

PREVIEW_MESSAGES = 20
OFFSETS_PER_SLICE = 1 << 16
QUANTILE_ACCURACY = 10_000

_PARTITION_KEY = ["topic", "msg_partition"]

# Maps Spark variant types to JSON types; any other type is a number.
_JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed message's position, `broker_time` and `ts` (same type in all feeds)."""
    messages = read_messages(spark, data_dir, *FEED_TOPICS)
    return decode_fields(
        messages, LISTENS, "ts", keep=[*POSITION_COLUMNS, "broker_time"]
    )


def preview_latest_messages(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_MESSAGES
) -> DataFrame:
    """Return the latest `count` messages of each topic as text, in a deterministic order.

    The first pass reads only arrival times to find each topic's cutoff, so that the second pass
    can skip the payloads of older messages.
    """
    messages = read_messages(spark, data_dir)
    order = [F.desc("broker_time"), "msg_partition", F.desc("msg_offset")]
    get_latest = partial(top_per_group, keys=["topic"], count=count, rank="row_no")
    cutoffs = (
        get_latest(messages, order=order[:1])
        .groupBy("topic")
        .agg(F.min(arrival_ms()))
        .collect()
    )
    cutoff_filters = [
        (F.col("topic") == topic)
        & (F.col("broker_time") >= F.timestamp_millis(F.lit(cutoff_ms)))
        for topic, cutoff_ms in cutoffs
    ]
    recent = messages.filter(any_of(cutoff_filters))
    return get_latest(recent, order=order).select(
        "topic",
        "row_no",
        "msg_partition",
        "msg_offset",
        "broker_time",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload fields by JSON type, with counts and first and last arrival times.

    Fields that are not `declared`, or that appear with several types, indicate schema drift.
    """
    payload = F.try_variant_get(
        F.try_parse_json(decode_utf8("msg_value")), "$", "map<string,variant>"
    )
    messages = read_messages(spark, data_dir, *FEED_TOPICS)
    fields = messages.select(
        "topic", "broker_time", F.explode(payload).alias("field", "value")
    )

    type_map = F.create_map(
        *(F.lit(name) for entry in _JSON_KINDS.items() for name in entry)
    )
    json_type = F.ifnull(
        type_map[F.substring_index(F.schema_of_variant("value"), "<", 1)],
        F.lit("number"),
    )
    profile = fields.groupBy("topic", "field", json_type.alias("json_kind")).agg(
        F.count("*").alias("n_messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    topic, field = F.col("topic"), F.col("field")
    schema_checks = [
        F.when(topic == feed.topic, field.isin(feed.schema.names)) for feed in FEEDS
    ]
    return profile.withColumn("declared", F.coalesce(*schema_checks))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every topic partition for missing offsets, which indicate lost messages.

    Offsets are packed into 64-bit bitmaps before the shuffle. A gap is then a run of zeros within
    a bitmap, or the range between one bitmap's last offset and the next bitmap's first.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("msg_offset", F.lit(64))
    )
    messages = read_messages(spark, data_dir)
    bitmaps = messages.groupBy(
        *_PARTITION_KEY, F.shiftright("msg_offset", 6).alias("word")
    ).agg(
        F.bit_or(bit).alias("bits"),
        F.sum(F.length("msg_value")).alias("n_bytes"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    zero_runs = F.regexp_extract_all(F.bin("bits"), F.lit("0+(?=1)"), 0)
    gap_to_next = F.zeroifnull(F.col("next.first") - F.col("last") - 1)
    gap_lengths = F.array_append(F.transform(zero_runs, F.length), gap_to_next)
    bitmap_pairs = Sequences.in_slices(
        bitmaps, _PARTITION_KEY, "first", 64 * OFFSETS_PER_SLICE
    ).with_next()
    by_partition = bitmap_pairs.withColumn("missing", gap_lengths).groupBy(
        *_PARTITION_KEY
    )

    n_messages = F.sum(F.bit_count("bits"))
    return by_partition.agg(
        n_messages.alias("n_messages"),
        F.zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum(F.size(F.array_remove("missing", 0))).alias("n_gaps"),
        (F.max("last") - F.min("first") + 1 - n_messages).alias("n_missing"),
        F.max(F.array_max("missing")).alias("longest_gap"),
    )


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order events arrive, to show what each lateness threshold would drop.

    `n_timed` counts messages with a valid `ts`: neither negative nor later than arrival. Lag is
    measured against the latest valid `ts` among earlier messages in the same topic partition.
    """
    valid_ts = F.when(F.col("ts").between(0, arrival_ms()), F.col("ts")).alias("ts")
    day = arrival_date().alias("arrival_date")
    message_times = materialize(
        _message_times(spark, data_dir).select(*POSITION_COLUMNS, day, valid_ts)
    )
    sequences = Sequences.in_slices(
        message_times, _PARTITION_KEY, "msg_offset", OFFSETS_PER_SLICE
    )
    with_max_ts = sequences.with_running({"newest": Running.max("ts")})

    lag = F.col("newest") - F.col("ts")
    return with_max_ts.groupBy("topic", "arrival_date").agg(
        F.count("*").alias("n_messages"),
        F.count("ts").alias("n_timed"),
        F.count_if(lag > 0).alias("n_behind"),
        F.count_if(lag > MINUTE_MS).alias("n_over_minute"),
        F.count_if(lag > HOUR_MS).alias("n_over_hour"),
        F.count_if(lag > DAY_MS).alias("n_over_day"),
        F.max(lag).alias("max_lag_ms"),
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads within each topic, with their first and last arrival times."""
    messages = read_messages(spark, data_dir).filter(F.length("msg_value") > 0)
    payloads = messages.groupBy(
        "topic", F.sha2("msg_value", 256).alias("value_sha256")
    ).agg(
        F.count("*").alias("n_copies"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    return payloads.filter(F.col("n_copies") > 1)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from event time to arrival, per feed and day.

    Each estimate is an observed delay with a relative rank error of at most 1/10,000.
    """
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    delay = arrival_ms() - F.col("ts")
    estimates = F.percentile_approx(delay, list(quantiles.values()), QUANTILE_ACCURACY)
    valid_times = _message_times(spark, data_dir).filter(is_valid_time())
    return valid_times.groupBy("topic", arrival_date().alias("arrival_date")).agg(
        F.count("*").alias("n_messages"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def suspect_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event times that are missing or over a week from arrival, per feed and likely cause.

    These messages create outlier partitions with small files, counted in `n_partitions`.
    Timestamps classified as `in_seconds` or `in_microseconds` can be repaired by rescaling.
    """
    ts = F.col("ts")
    earliest = arrival_ms() - WEEK_MS
    latest = arrival_ms() + WEEK_MS
    fault = (
        F.when(ts.isNull(), "missing")
        .when(ts.between(earliest / 1000, latest / 1000), "in_seconds")
        .when(ts.between(earliest * 1000, latest * 1000), "in_microseconds")
        .when(ts <= 0, "unset_clock")
        .when(ts < earliest, "far_past")
        .otherwise("far_future")
    )
    message_times = with_event_time(_message_times(spark, data_dir))
    anomalies = message_times.filter(ts.isNull() | ~ts.between(earliest, latest))
    return anomalies.groupBy("topic", fault.alias("fault")).agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("date", "hour").alias("n_partitions"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
