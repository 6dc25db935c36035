"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelake.operators.joins import skew_safe_join
from tonelake.storage.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Root nodes have no row of their own.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("root"),
    ]
    directed_edges = materialize(_drop_self_loops(edges.select(*endpoints)))
    while not _has_converged(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
