"""Distinguish days on which a service ran from days that have events only due to clock errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_DAYS = 7


def service_days(daily_totals: DataFrame) -> DataFrame:
    """Return each valid service `day` with `usual`, the rolling median of daily event counts.

    The input has one row per active `day` with its event `total`. Days are grouped into runs, split
    at gaps of over a week. A day needs at least 10% of the median of itself and the three days on
    either side in its run, so neither a spike nor growth excludes other days. The run with the most
    events is the main run and is valid. Another run is valid if its busiest day reaches 10% of the
    main run's median daily total or, if it has at least seven days, of the main run's minimum.

    The windows process one row per day, regardless of event volume.
    """
    total = F.col("total")
    by_day = Window.orderBy("day")
    by_run = Window.partitionBy("run")
    is_after_gap = F.col("day") - F.lag("day").over(by_day) > WEEK_DAYS
    nearby_totals = F.sort_array(
        F.collect_list(total).over(by_run.orderBy("day").rowsBetween(-3, 3))
    )
    lower_median = F.get("nearby", F.shiftright(F.size("nearby") - 1, 1))
    run_stats = F.struct(
        F.sum(total).over(by_run).alias("events"),
        F.median(total).over(by_run).alias("median"),
        F.min(total).over(by_run).alias("quietest"),
    )
    is_long_run = F.count("*").over(by_run) >= WEEK_DAYS
    baseline = F.when(is_long_run, F.col("main.quietest")).otherwise(
        F.col("main.median")
    )
    return (
        daily_totals.withColumn("after_gap", is_after_gap)
        .withColumn("run", F.count_if("after_gap").over(by_day))
        .withColumn("nearby", nearby_totals)
        .withColumn("usual", lower_median)
        .filter(total * 10 >= F.col("usual"))
        .withColumn("figures", run_stats)
        .withColumn("main", F.max("figures").over(Window.partitionBy()))
        .withColumn("is_real", F.max(total).over(by_run) * 10 >= baseline)
        .filter("is_real")
        .select("day", "usual")
    )
