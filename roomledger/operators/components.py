"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, least

from roomledger.operators.relational import skew_join
from roomledger.runtime.scratch import ScratchSpace


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours (``lowest``) and its maximum neighbour (``highest``)."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return bidirectional_edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("lowest"),
        F.max("neighbour").alias("highest"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = nodes.selectExpr("node AS low", "lowest")
    return skew_join(edges, min_neighbours, ["low"], "inner", ["high"]).selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    edges_with_min = skew_join(edges, min_neighbours, ["high"], "inner", ["low"])
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reduce edges (``high`` > ``low``) to one edge from each non-root node to its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and a chain converges in a logarithmic number
    of steps. Neighbours are only aggregated, never collected into a list. Duplicate edges do not
    affect the result, so deduplication is skipped to avoid a shuffle.
    """
    unconverged_count = count_if(expr("lowest < node AND lowest < highest"))
    while True:
        nodes, metrics = scratch.measure(
            _neighbourhoods(edges), unsettled=unconverged_count
        )
        if not metrics["unsettled"]:
            return nodes.where("lowest < node").selectExpr(
                "node AS high", "lowest AS low"
            )
        edges = scratch.materialize(_large_star(edges, nodes))
        edges = scratch.materialize(_small_star(edges))
