"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored


def _centred(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours below the smallest node around: the larger ones, or the node and its smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    centre = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger:
        moved = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = around.join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(centre.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is the smallest node reachable.

    ``edges`` holds two long columns ``a`` and ``b``; direction, repeats and loops don't matter. Large
    and small stars alternate until every edge points at its component's smallest node, which takes a
    number of steps in the order of the logarithm of the largest component. Each step is stored, and
    hubs stay joins that adaptive execution can split.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not edges.isEmpty():
        # Done when all nodes hang directly below a node that has nothing smaller.
        inner = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        several = edges.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and several.isEmpty():
            break
        edges = stored(_centred(_centred(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
