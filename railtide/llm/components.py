"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and a chain of n nodes takes about log n iterations. Adjacency lists are never
collected: each node's minimum neighbour is aggregated and joined back, and AQE handles join skew from high-degree nodes.
"""

from pyspark.sql import DataFrame

from railtide.llm.workspace import Workspace, coalesce_aggregate, join_aggregate
from railtide.relational import aggregate, select


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. Duplicate edges, self-loops and edges to null are ignored.
    """
    endpoint_cols = ", ".join(edges.columns)
    edges = select(
        edges, high=f"greatest({endpoint_cols})", low=f"least({endpoint_cols})"
    ).where("high != low")
    edges = workspace.save(coalesce_aggregate(edges.distinct()), "links")
    while not _is_star_forest(edges):
        edges = workspace.save(_small_star(_large_star(edges)), "links")
    return select(edges, node="high", component="low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return select(
        join_aggregate(edges, min_neighbours, ["low"], "left"),
        "high",
        low="coalesce(smallest, low)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges), ["high"])
    return coalesce_aggregate(
        select(joined, high="if(low = smallest, high, low)", low="smallest").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return coalesce_aggregate(aggregate(edges, ["high"], smallest="min(low)"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS leaf), struct(low AS node, false AS leaf)))"
    )
    nodes = coalesce_aggregate(
        aggregate(endpoints, ["node"], unsettled="any(leaf) AND count(*) > 1")
    )
    return nodes.where("unsettled").count() == 0
