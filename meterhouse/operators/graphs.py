"""PageRank and shortest paths over weighted edges (``source``, ``target``, ``weight``) with non-null nodes.

Both iterate with joins and aggregations until convergence. The edges should be materialized (stored or pinned).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, zeroifnull

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.session import pin

# Truncate lineage and check convergence after this many PageRank iterations.
_ITERATIONS_PER_CHECK = 8

# Floating-point error from summation order stays below this, so using it as a minimum guarantees termination.
_ROUNDING_TOLERANCE = 1e-13


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with total error within about ``tolerance``.

    With probability ``damping``, the random walk follows an edge chosen by weight. Otherwise, and from dangling
    nodes, it teleports to any node. Teleports go through a virtual null node, so an iteration is one join and one sum.
    """
    if not 0 <= damping < 1:
        raise ValueError("Without some chance of a jump, the walk need not converge.")
    transitions = pin(_transition_probabilities(edges, damping))
    transition_lookup = broadcast_if_small(transitions)
    ranks = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS share"
    )
    residual = math.inf
    while residual > max(tolerance, _ROUNDING_TOLERANCE):
        new_ranks = ranks
        for _ in range(_ITERATIONS_PER_CHECK):
            inbound = new_ranks.join(
                transition_lookup, expr("node <=> source")
            ).groupBy(col("target").alias("node"))
            new_ranks = inbound.agg(F.sum(col("share") * col("chance")).alias("share"))
        prev_ranks, ranks = ranks, pin(new_ranks)
        deltas = (
            ranks.union(prev_ranks.selectExpr("node", "-share"))
            .groupBy("node")
            .agg(F.sum("share").alias("by"))
        )
        residual = deltas.agg(zeroifnull(F.sum(F.abs("by")))).first()[0]
    node_ranks = ranks.filter("node IS NOT NULL")
    return node_ranks.select(
        "node", (col("share") / node_ranks.agg(F.sum("share")).scalar()).alias("score")
    )


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return transition probabilities as ``chance``. A 0.5 self-loop on the virtual node prevents oscillation."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (source, weight)"
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    direct = edges.join(nodes, "source").selectExpr(
        "source", "target", f"{damping}D * weight / outgoing AS chance"
    )
    to_virtual = nodes.selectExpr(
        "source", "NULL", f"1 - IF(outgoing > 0, {damping}D, 0)"
    )
    from_virtual = nodes.select(
        lit(None), "source", 0.5 / nodes.agg(count("*")).scalar()
    )
    self_loop = nodes.limit(1).selectExpr("NULL", "NULL", "0.5D")
    return direct.union(to_virtual).union(from_virtual).union(self_loop)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum path ``weight`` from each ``source`` to every other reachable ``target``.

    ``hops`` is the fewest edges that achieve that weight. Weights must be non-negative integers. Each iteration
    extends, by one edge, only the paths that the previous iteration improved.
    """
    edges = edges.filter("source != target")
    next_edges = broadcast_if_small(
        edges.selectExpr("source AS target", "target AS next", "weight AS step")
    )
    paths = edges.select("source", "target", "weight", lit(1).alias("hops"))
    hops = 1
    while True:
        best = paths.groupBy("source", "target").agg(
            F.min(struct("weight", "hops")).alias("best")
        )
        paths = pin(best.select("source", "target", "best.*"))
        frontier = paths.filter(col("hops") == hops)
        if frontier.isEmpty():
            return paths
        extended = (
            frontier.join(next_edges, "target")
            .filter("source != next")
            .groupBy("source", "next")
        )
        hops = hops + 1
        paths = paths.union(extended.agg(F.min(col("weight") + col("step")), lit(hops)))
