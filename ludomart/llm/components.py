"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the smallest node in its component. Requires ``low < high``.

    Each iteration sets a node's parent to the minimum of itself and its neighbours, then reconnects each
    edge to its endpoints' parents. Path lengths halve until every component is a star around its root.
    Minima are aggregated map-side and high-degree nodes are salted, so no task processes an entire star.
    """
    while True:
        edges = materialize(edges.distinct(), "links")
        endpoints = edges.select(
            "low", *aliased_columns(node="explode(array(low, high))")
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                *aliased_columns(root="min(low)", count="count(*)")
            ),
            "nodes",
        )
        if nodes.filter("root < node AND count > 1").isEmpty():
            return nodes.select("node", "root")
        for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
            parents = nodes.withColumnsRenamed(
                {"node": endpoint, "root": f"{endpoint}_parent"}
            )
            edges = join_spread(
                edges, parents.drop("count"), endpoint, other_endpoint, counts=parents
            )
        # Keep the child endpoint of each child-parent edge, or the child would drop out of the graph.
        reconnected = edges.select(
            *aliased_columns(
                one="low_parent", other="if(low = high_parent, high, high_parent)"
            )
        )
        edges = reconnected.filter("one != other").select(
            *aliased_columns(low="least(one, other)", high="greatest(one, other)")
        )
