"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; a component is named by its smallest node.

    Each round sends every node to the smallest of itself and its neighbours and redraws the links
    between these; links within a group vanish. The number of nodes that still have links falls
    at least by half, so a few rounds suffice. A node with very many links is reduced map-side.
    """
    edges = checkpointed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    names = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("to")))
        if names is None:
            names = least.select("node", F.col("to").alias("component"))
        else:
            moved = least.select(F.col("node").alias("component"), "to")
            names = names.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        names = checkpointed(names)
        ends = [least.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b")]
        redrawn = edges.join(ends[0], "a").join(ends[1], "b")
        edges = checkpointed(
            redrawn.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).filter("a < b").distinct()
        )
    return names if names is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
