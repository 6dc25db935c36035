"""Session summaries and page transition reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, PAGE_VIEWS
from tonelake.functions.events import UPGRADE_PAGE, has, has_valid_ts_and_fields
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import distinct_events
from tonelake.operators.sequences import Sequences, exact_medians
from tonelake.operators.walks import reach_probability
from tonelake.sources.tables import read_feed
from tonelake.storage.scratch import materialize

_STEP_ORDER = ["ts", "iteminsession", "page"]
_TRANSITION_COLUMNS = ["from_page", "to_page"]


def session_transitions(page_views: DataFrame) -> DataFrame:
    """Return `from_page`, `to_page` and the `gap_ms` between them for each distinct session step.

    `to_page` and `gap_ms` are null for a session's last step.
    """
    valid_views = page_views.filter(has_valid_ts_and_fields("sessionid", *_STEP_ORDER))
    steps = Sequences.of(
        valid_views.select("sessionid", *_STEP_ORDER), "sessionid", *_STEP_ORDER
    )
    return steps.with_next().select(
        F.col("page").alias("from_page"),
        F.col("next.page").alias("to_page"),
        (F.col("next.ts") - F.col("ts")).alias("gap_ms"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's duration, entry and exit pages, and user, error and listen counts."""
    views, listens = (
        read_feed(spark, data_dir, feed).filter(has_valid_ts_and_fields("sessionid"))
        for feed in (PAGE_VIEWS, LISTENS)
    )
    step = F.when(has("page"), F.struct(*_STEP_ORDER))
    requests = distinct_events(views, "sessionid", "userid", "status", *_STEP_ORDER)
    sessions = requests.groupBy("sessionid").agg(
        F.min("ts").alias("start_ts"),
        (F.max("ts") - F.min("ts")).alias("length_ms"),
        F.count("*").alias("page_views"),
        F.count_if(F.col("status") >= 400).alias("n_errors"),
        F.count_distinct("userid").alias("n_users"),
        F.min(step)["page"].alias("entry_page"),
        F.max(step)["page"].alias("exit_page"),
    )
    listens_by_session = distinct_events(listens, "sessionid").groupBy("sessionid")
    listen_counts = listens_by_session.agg(F.count("*").alias("listens"))
    return sessions.join(listen_counts, "sessionid", "left").fillna({"listens": 0})


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, probability and exact median time gap of each page transition.

    A null `to_page` marks the end of the session.
    """
    steps = session_transitions(read_feed(spark, data_dir, PAGE_VIEWS))
    gap_counts = materialize(steps.groupBy(*_TRANSITION_COLUMNS, "gap_ms").count())
    counts = gap_counts.groupBy(*_TRANSITION_COLUMNS).agg(
        F.sum("count").alias("n_transitions")
    )
    outgoing_totals = counts.groupBy("from_page").agg(
        F.sum("n_transitions").alias("departures")
    )
    medians = exact_medians(
        gap_counts.filter(has("to_page")), _TRANSITION_COLUMNS, "gap_ms", "count"
    )
    transitions = skew_safe_join(
        counts.join(medians, _TRANSITION_COLUMNS, "left"),
        outgoing_totals,
        ["from_page"],
    )
    return transitions.select(
        *_TRANSITION_COLUMNS,
        "n_transitions",
        (F.col("n_transitions") / F.col("departures")).alias("probability"),
        F.col("median").alias("median_gap_ms"),
    )


def upgrade_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches an upgrade from each page.

    Sessions are modelled as a Markov chain using the observed transition and exit frequencies.
    """
    steps = session_transitions(read_feed(spark, data_dir, PAGE_VIEWS))
    edges = materialize(
        steps.groupBy(*_TRANSITION_COLUMNS).count().toDF("source", "target", "weight")
    )
    pages = edges.groupBy(F.col("source").alias("page")).agg(
        F.sum("weight").alias("n_steps")
    )
    return pages.join(
        reach_probability(edges, UPGRADE_PAGE).toDF("page", "probability"), "page"
    )
