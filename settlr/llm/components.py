"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlr.sinks.tables import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)`` that has a link.

    ``component`` is the smallest node that can be reached.  Edges that touch a
    NULL and loops count for nothing; repeated edges and either direction are
    fine.  Alternates two steps until every component is a star around its
    smallest node: link each larger neighbour, then each smaller one, to the
    smallest neighbour.  The number of steps grows with the logarithm of the
    graph's size.  The smallest neighbour is an aggregate that combines before
    the shuffle and is joined back, so a node with a large share of all edges is
    never gathered in one task.  Each step is stored, which cuts the lineage.
    """
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").cast("long").alias("u"), F.least("src", "dst").cast("long").alias("v"))
    links = materialize(links.distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v"))
        small = _smallest(large)
        links = large.join(small, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(links.unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "links")
