"""Propensity models for whether a user lapses or upgrades in the week after a cutoff.

Both models train on user snapshots taken at the start of each of the last `training_weeks` weeks.
Features use the user's full history up to the snapshot, and the label is that week's outcome. This
limits the training set to `training_weeks` rows per user. To prevent leakage, features and training
labels use no data from the cutoff onwards.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import PAGE_VIEWS, STATUS_CHANGES
from tonelake.functions.events import (
    ADVERT_PAGE,
    CANCEL_PAGE,
    LEVELS,
    OFFER_PAGE,
    REACTION_PAGES,
    UPGRADE_PAGE,
    has_valid_ts_and_fields,
)
from tonelake.functions.numbers import floor_div
from tonelake.functions.times import DAY_MS, WEEK_MS, epoch_ms, is_valid_time
from tonelake.plans.models import DEFAULT_CUTOFF
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import materialize

TRAINING_WEEKS = 2

# Pages whose view counts are used to build user features.
_SIGNAL_PAGES = {
    "adverts": ADVERT_PAGE,
    "offers": OFFER_PAGE,
    "cancellations": CANCEL_PAGE,
    **REACTION_PAGES,
}


def user_snapshots(
    page_views: DataFrame, cutoff_ms: int, training_weeks: int
) -> DataFrame:
    """Return `features` and `is_free` per user at the cutoff (`week` 0) and each training week."""
    history = page_views.filter(
        has_valid_ts_and_fields("userid") & (F.col("ts") < cutoff_ms)
    )
    count_conditions = {
        name: F.col("page") == page for name, page in _SIGNAL_PAGES.items()
    }
    count_conditions |= {"views": F.lit(True), "errors": F.col("status") >= 400}
    timestamps = {
        f"last_{level}": F.when(F.col("level") == level, F.col("ts"))
        for level in LEVELS
    }
    timestamps |= {
        "registered": F.when(is_valid_time("registration"), F.col("registration"))
    }
    daily = history.groupBy(
        "userid", floor_div(F.col("ts") - cutoff_ms, DAY_MS).alias("day")
    ).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(F.max(ts).alias(name) for name, ts in timestamps.items()),
    )

    weeks = F.explode(F.sequence(F.lit(-training_weeks), F.lit(0)))
    age_days = F.col("week") * 7 - F.col("day")
    by_user_week = (
        daily.withColumn("week", weeks).filter(age_days > 0).groupBy("userid", "week")
    )
    totals = by_user_week.agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        *(F.max(name).alias(name) for name in timestamps),
        F.min(age_days).alias("idle_days"),
        F.count_if(age_days <= 7).alias("recent_days"),
        F.sum(F.when(age_days <= 7, F.col("views")).otherwise(0)).alias("recent_views"),
        (F.count("*") / (F.least(F.max(age_days), F.lit(28)) + 3)).alias("regularity"),
    )
    is_free = F.col("last_free") > F.ifnull("last_paid", F.lit(-1))
    features = _features(cutoff_ms + F.col("week").cast("long") * WEEK_MS)
    return totals.select(
        "userid", "week", is_free.alias("is_free"), features.alias("features")
    )


def _features(snapshot_ms: Column) -> Column:
    """Build features from rates and recent counts, which are comparable across history lengths."""
    account_days = F.greatest((snapshot_ms - F.col("registered")) / DAY_MS, F.lit(0.0))
    counts = [
        F.least("idle_days", F.lit(60)),
        "recent_days",
        "recent_views",
        account_days,
    ]
    rates = [
        F.sqrt(F.col(name) / (F.col("views") + 10))
        for name in (*_SIGNAL_PAGES, "errors")
    ]
    flags = [F.col("cancellations") > 0, F.isnotnull("last_paid")]
    return F.array(
        *map(F.log1p, counts), "regularity", *rates, *(f.cast("double") for f in flags)
    )


def with_outcome_label(
    snapshots: DataFrame, events: DataFrame, cutoff_ms: int, training_weeks: int
) -> DataFrame:
    """Add the `happened` label: whether the user has an event in the week after the snapshot."""
    start_ms = cutoff_ms - training_weeks * WEEK_MS
    end_ms = cutoff_ms + WEEK_MS - 1
    in_range = F.col("ts").between(start_ms, end_ms)
    week = (
        floor_div(F.when(in_range, F.col("ts")) - cutoff_ms, WEEK_MS)
        .cast("int")
        .alias("week")
    )
    positives = (
        events.filter(has_valid_ts_and_fields("userid") & in_range)
        .select("userid", week)
        .distinct()
    )
    labelled = snapshots.join(
        positives.withColumn("happened", F.lit(True)), ["userid", "week"], "left"
    )
    return labelled.fillna({"happened": False})


def train_and_score(examples: DataFrame, label_col: str) -> DataFrame:
    """Fit a logistic regression on the weeks before week 0 and score the users in week 0.

    If the training set is empty or has only one class, every `score` is the Laplace-smoothed
    positive rate.
    """
    columns = {
        "label": F.col(label_col).cast("double"),
        "features": array_to_vector("features"),
    }
    examples = materialize(examples).withColumns(columns)
    train_df = examples.filter(F.col("week") < 0)
    test_df = examples.filter(F.col("week") == 0)
    n_examples, n_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n_examples):
        scored = test_df.withColumn("score", F.lit((n_positive + 1) / (n_examples + 2)))
    else:
        model = LogisticRegression(regParam=0.02, maxIter=20, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("userid", label_col, "score")


def predict_lapsed_users(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return each known user's probability of being inactive next week, with the actual outcome."""
    views = read_feed(spark, data_dir, PAGE_VIEWS)
    cutoff_ms = epoch_ms(cutoff)
    snapshots = user_snapshots(views, cutoff_ms, training_weeks)
    examples = with_outcome_label(snapshots, views, cutoff_ms, training_weeks)
    return train_and_score(examples.withColumn("lapsed", ~F.col("happened")), "lapsed")


def predict_upgrades(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return each free user's probability of upgrading next week, with the actual outcome."""
    views = read_feed(spark, data_dir, PAGE_VIEWS)
    cutoff_ms = epoch_ms(cutoff)
    upgrades = read_feed(spark, data_dir, STATUS_CHANGES).filter(
        F.col("page") == UPGRADE_PAGE
    )
    snapshots = user_snapshots(views, cutoff_ms, training_weeks).filter("is_free")
    examples = with_outcome_label(snapshots, upgrades, cutoff_ms, training_weeks)
    return train_and_score(
        examples.withColumnRenamed("happened", "upgraded"), "upgraded"
    )
