"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.session import stored


def _star(edges: DataFrame) -> DataFrame:
    """One round: link every node's larger neighbours, then its smaller ones,
    to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return small.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (the
    smallest node in it).

    ``edges`` has the columns a and b.  Each round contracts neighbourhoods to
    stars, so long chains shrink by a constant factor and the number of rounds
    grows with the logarithm of the number of nodes.  Every round is written
    to the shared checkpoint folder.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "component-edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = stored(_star(edges), "component-edges")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
