"""Random walks on weighted graphs: PageRank and hitting probabilities."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelake.functions.numbers import ceil_div
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import union_all
from tonelake.session import isolated_session, task_count_for_rows
from tonelake.storage.scratch import cached, materialize, stage

STEPS_PER_CHECKPOINT = 8
MAX_CHECKPOINTS = 2_000

# A node with a higher out-degree than this has its edges salted across several tasks.
HUB_EDGES = 200_000
MIN_TASK_EDGES = 50_000

# Each doubling squares the transition matrix, so this covers walks of 2 ** 64 steps.
MAX_DOUBLINGS = 64

_EDGE_COLUMNS = ["source", "target", "weight"]

# All steps have the same query plan, so avoid replanning and recompiling it.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}
_STEP_SQL = """
    SELECT /*+ SHUFFLE_HASH(senders) */
        target AS node, max(pieces) AS pieces, sum(inflow + share * value) AS value
    FROM {{flows}}
    JOIN (SELECT node AS source, {piece} AS piece, value FROM ({values})) AS senders USING ({keys})
    GROUP BY target
"""


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    hub_edges: int = HUB_EDGES,
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score` from edges (`source`, `target`, `weight`).

    Teleport mass and the scores of dangling nodes are distributed uniformly. Iteration stops when
    no score has a relative change above `tolerance` between two checkpoints.
    """
    value = F.col("value")
    teleport_mass = F.when(F.col("exits") > 0, 1 - damping).otherwise(1.0) * value
    metrics = [
        F.max(F.abs(1 - F.col("before") / value)),
        F.avg(teleport_mass),
        F.sum(value),
    ]

    transitions = _normalize_edge_weights(edges).withColumn(
        "share", F.col("share") * damping
    )
    with _prepare_iteration(
        nodes.withColumn("inflow", F.lit(1.0)), transitions, hub_edges
    ) as (state, advance):
        for _ in range(MAX_CHECKPOINTS):
            max_change, mean_teleport, total = state.agg(*metrics).first()
            if max_change is None or max_change <= tolerance:
                scores = state.select("node", (value / F.lit(total)).alias("score"))
                return stage(scores, nodes.sparkSession)
            # Rescale so the teleport mass per node equals its inflow, which speeds up convergence.
            state = advance(state.withColumn("value", value / mean_teleport))
    raise ConvergenceError("PageRank did not settle")


def reach_probability(
    edges: DataFrame, goal: str, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the `probability` that a walk reaches `goal` from each `node` with outgoing edges.

    Edges are (`source`, `target`, `weight`), and a null target ends the walk. Each iteration
    self-joins the transitions to double the path length, and drops self-loops, which only delay a
    walk. It stops once no transition to a node that can still reach the goal has a probability
    above `tolerance`. `edges` is read several times.
    """
    source, target = F.col("source"), F.col("target")
    nodes = edges.select(source.alias("node")).distinct()
    not_self_loop = ~source.eqNullSafe(target)
    is_absorbing = target.isNull() | (target == goal)
    joined = skew_safe_join(
        edges, nodes.withColumn("target", F.col("node")), ["target"], "left"
    )
    target_or_null = F.when(target == goal, target).otherwise(F.col("node"))
    resolved_edges = joined.select("source", target_or_null, "weight")
    transitions = materialize(
        _normalize_edge_weights(
            resolved_edges.toDF(*_EDGE_COLUMNS).filter(not_self_loop & (source != goal))
        )
    )

    for _ in range(MAX_DOUBLINGS):
        goal_probabilities = (
            transitions.filter(target == goal)
            .select("source", "share")
            .toDF("node", "probability")
        )
        pending = skew_safe_join(
            transitions, goal_probabilities.toDF("target", "chance"), ["target"], "semi"
        )
        if pending.filter(F.col("share") > tolerance).isEmpty():
            probability = F.coalesce(
                "probability", (F.col("node") == goal).cast("double")
            )
            return nodes.join(goal_probabilities, "node", "left").withColumn(
                "probability", probability
            )
        paths = skew_safe_join(
            transitions,
            transitions.toDF("target", "next", "next_share"),
            ["target"],
            "left",
        )
        path_end = F.when(is_absorbing, target).otherwise(F.col("next"))
        weight = F.sum(F.col("share") * F.ifnull("next_share", F.lit(1)))
        squared = paths.groupBy("source", path_end).agg(weight)
        transitions = materialize(
            _normalize_edge_weights(
                squared.toDF(*_EDGE_COLUMNS).filter(
                    not_self_loop & (F.col("weight") > 0)
                )
            )
        )
    raise ConvergenceError("the reach probabilities did not settle")


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Return each edge's `share` of the total outgoing weight of its source."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = F.col("weight") / F.col("total")
    return skew_safe_join(edges, totals, ["source"]).select(
        "source", "target", share.alias("share")
    )


@contextmanager
def _prepare_iteration(
    nodes: DataFrame, moves: DataFrame, hub_edges: int
) -> Iterator[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Yield the initial state and a function that advances it by `STEPS_PER_CHECKPOINT` steps.

    Each step sets `value = inflow + sum(share * source value)`. A state holds each node's `value`,
    its value `before` those steps and its out-degree (`exits`). The transitions in `moves` are
    partitioned and cached once, so a step shuffles only partial sums. If there are hubs, their
    edges are salted and a step also replicates each value to its salts. States belong to an
    isolated session, so its settings do not affect other jobs.
    """
    out_degrees = moves.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("exits")
    )
    nodes = (
        nodes.select("node", "inflow")
        .join(out_degrees, "node", "left")
        .fillna({"exits": 0})
    )
    nodes = materialize(
        nodes.withColumn("pieces", ceil_div(F.col("exits") + 1, hub_edges))
    )

    is_hub = F.col("pieces") > 1
    n_edges, n_hubs = nodes.agg(
        F.zeroifnull(F.sum(F.col("exits") + 1)), F.count_if(is_hub)
    ).first()
    join_keys, salt_sql = ["source"], "0"
    if n_hubs:
        hubs = nodes.filter(is_hub).select(F.col("node").alias("source"), "pieces")
        join_keys = ["source", "piece"]
        salt_sql = "explode(sequence(0, pieces - 1))"
        salt = F.pmod(F.xxhash64("target"), F.col("pieces"))
        moves = skew_safe_join(moves, hubs, ["source"], "left").withColumn(
            "piece", salt
        )

    # Zero-weight self-loops add each node's inflow and retain nodes with no incoming edges.
    self_loops = nodes.select("node", "node", "inflow", "pieces")
    flows = union_all(
        [moves.drop("pieces"), self_loops.toDF("source", "target", "inflow", "pieces")]
    )
    n_partitions = task_count_for_rows(nodes.sparkSession, n_edges, MIN_TASK_EDGES)
    settings = _STEP_SETTINGS | {"spark.sql.shuffle.partitions": str(n_partitions)}
    spark = isolated_session(nodes.sparkSession, settings)

    query = "SELECT node, pieces, value FROM {state}"
    for _ in range(STEPS_PER_CHECKPOINT):
        query = _STEP_SQL.format(
            values=query, piece=salt_sql, keys=", ".join(join_keys)
        )

    def advance(cached_flows: DataFrame, state: DataFrame) -> DataFrame:
        new_values = (
            spark.sql(query, state=state, flows=cached_flows)
            .drop("pieces")
            .hint("shuffle_hash")
        )
        previous_state = state.drop("before").withColumnRenamed("value", "before")
        return materialize(previous_state.join(new_values, "node"))

    initial_state = nodes.withColumns({"value": F.col("inflow"), "before": F.lit(0.0)})
    with cached(stage(flows.fillna(0), spark).repartition(*join_keys)) as cached_flows:
        yield stage(initial_state, spark), partial(advance, cached_flows)
