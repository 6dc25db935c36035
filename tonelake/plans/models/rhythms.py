"""Time-of-day listener segmentation and hourly play volume forecasting."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.events import has_valid_ts_and_fields
from tonelake.functions.numbers import floor_div
from tonelake.functions.times import DAY_MS, HOUR_MS, WEEK_MS, epoch_ms, utc_date
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import number_rows
from tonelake.operators.service_days import service_days
from tonelake.plans.models import DEFAULT_CUTOFF, SEED
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import materialize

SEGMENTS = 5
BLOCK_HOURS = 4
WEEK_HOURS = 168
WEEKLY_DECAY = 0.6


def listener_segments(
    spark: SparkSession, data_dir: str, n_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster listeners into `n_segments` segments by their play distribution over the UTC day.

    k-means runs on each user's share of plays in six four-hour blocks, so all users have equal
    weight. If there are at most `n_segments` distinct profiles, each becomes its own segment.
    """
    listens = read_feed(spark, data_dir, LISTENS).filter(
        has_valid_ts_and_fields("userid")
    )
    block_start = floor_div(F.col("ts") % DAY_MS, BLOCK_HOURS * HOUR_MS) * BLOCK_HOURS
    blocks = {
        f"share_{hour:02d}": block_start == hour for hour in range(0, 24, BLOCK_HOURS)
    }
    shares = [
        (F.count_if(in_block) / F.count("*")).alias(name)
        for name, in_block in blocks.items()
    ]
    users = materialize(listens.groupBy("userid").agg(*shares))
    profiles = users.select(*blocks).distinct()
    if len(profiles.take(n_segments + 1)) <= n_segments:
        numbered = skew_safe_join(
            users, number_rows(profiles, list(blocks), "number"), list(blocks)
        )
        segment = (F.col("number") - 1).cast("int").alias("segment")
        return numbered.select("userid", segment, *blocks)
    features = users.withColumn("features", array_to_vector(F.array(*blocks)))
    model = KMeans(
        k=n_segments, seed=SEED, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features)
    return model.transform(features).select("userid", "segment", *blocks)


def _hourly_plays(listens: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return `plays` per `hour` offset from the cutoff, for past service days and the next week.

    Past days outside `service_days` reflect either clock errors or a feed outage. For low-volume
    feeds, days with no plays are also included, covering at least one week.
    """
    in_range = F.col("ts").between(0, cutoff_ms + WEEK_MS - 1)
    hour = floor_div(F.when(in_range, F.col("ts")) - cutoff_ms, HOUR_MS).alias("hour")
    counts = materialize(
        listens.filter(in_range).groupBy(hour).agg(F.count("*").alias("plays"))
    )

    history_by_day = counts.filter("hour < 0").groupBy(
        floor_div("hour", 24).alias("day")
    )
    daily_totals = history_by_day.agg(F.sum("plays").alias("total"))
    active_days = service_days(daily_totals)
    (first_day,) = active_days.agg(F.min("day")).first()
    calendar = listens.sparkSession.range(min(first_day or 0, -7), 0).toDF("day")
    first_hour = F.col("day") * 24
    baseline = F.coalesce(
        F.last("usual", ignorenulls=True).over(Window.orderBy("day")),
        F.last("usual", ignorenulls=True).over(Window.orderBy(F.desc("day"))),
    )
    is_valid_day = (F.zeroifnull("total") + 1) * 10 >= baseline
    daily_stats = calendar.join(daily_totals, "day", "left").join(
        active_days, "day", "left"
    )
    valid_days = daily_stats.withColumn("is_served", is_valid_day).filter("is_served")
    past_hours = valid_days.select(
        F.explode(F.sequence(first_hour, first_hour + 23)).alias("hour")
    )
    hours = past_hours.union(listens.sparkSession.range(WEEK_HOURS))
    return hours.join(counts, "hour", "left").fillna(0)


def forecast_hourly_listens(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    weekly_decay: float = WEEKLY_DECAY,
) -> DataFrame:
    """Return forecast and actual plays for each hour of the week starting at the cutoff.

    The forecast is the exponentially weighted mean for that hour of day over the full history,
    scaled by a weekday or weekend factor. Weights decay by a factor of `weekly_decay` per week.
    Hours with under a tenth of their median plays are treated as feed outages and excluded from
    training.
    """
    hour = F.col("hour")
    plays = F.col("plays")
    weight = F.col("weight")
    start_ms = epoch_ms(cutoff) + hour * HOUR_MS
    hour_of_day_window = Window.partitionBy(F.pmod(hour, F.lit(24)))
    day_type_window = Window.partitionBy(F.weekday(utc_date(start_ms)) >= 5)

    def weighted_ratio(
        numerator: Column, denominator: Column, window: WindowSpec
    ) -> Column:
        sums = [
            F.sum(weight * column).over(window) for column in (numerator, denominator)
        ]
        return F.zeroifnull(F.try_divide(*sums))

    is_outage = (plays + 1) * 10 < F.median(F.when(hour < 0, plays)).over(
        hour_of_day_window
    )
    latest_hour = F.max(F.when(hour < 0, hour)).over(hour_of_day_window)
    recency_weight = F.pow(
        F.lit(weekly_decay), floor_div(latest_hour - hour, WEEK_HOURS)
    )
    forecast = F.col("usual") * weighted_ratio(plays, F.col("usual"), day_type_window)
    return (
        _hourly_plays(read_feed(spark, data_dir, LISTENS), epoch_ms(cutoff))
        .withColumn("weight", F.when((hour < 0) & ~is_outage, recency_weight))
        .withColumn("usual", weighted_ratio(plays, F.lit(1), hour_of_day_window))
        .withColumn("forecast_plays", forecast)
        .filter(hour >= 0)
        .select(F.timestamp_millis(start_ms), plays, "forecast_plays")
        .toDF("hour_start", "actual_plays", "forecast_plays")
    )
