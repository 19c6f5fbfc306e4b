"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its smallest
    neighbour, then its smaller ones. Both keep components as they are, never add links and need about as
    many rounds as the logarithm of the longest chain. No node's neighbours are gathered in a list.
    Links with a null end and links from a node to itself are ignored.
    """
    def point(pairs: DataFrame, joined: DataFrame) -> DataFrame:
        """Link each neighbour v of a node u to u's smallest neighbour or u itself."""
        least = joined.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        moved = pairs.join(least, "u")
        return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()

    def state(edges: DataFrame):
        return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = point(both.where("v > u"), both)
        edges = materialize(point(large, large), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
