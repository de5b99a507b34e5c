"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").where("a != least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, as its smallest node.

    ``links`` has the columns ``a`` and ``b`` with non-NULL integers; their order, repeats and
    links of a node with itself do not matter. Returns ``node`` and ``component``, the smallest
    node's own row included. Edges are drawn together into stars, in a number of steps that
    grows with the logarithm of the number of nodes; each step is a table in the shared folder.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    edges, before = checkpointed(edges, "edges"), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        edges = checkpointed(_small_star(_large_star(edges).distinct()).distinct(), "edges")
    centres = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(centres)
