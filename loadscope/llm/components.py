"""Connected components of an undirected graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a long, b long)``: root is the smallest node it reaches.

    Alternates two steps until nothing changes: each node's larger neighbours are
    hung on its smallest neighbour, then its smaller ones are.  A node with very
    many links only ever needs their minimum, which is aggregated before the
    shuffle, and the number of passes grows with the logarithm of a chain's
    length.  Rows with a null end and links of a node to itself are ignored; a
    node without other links gets no row.
    """
    edges = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                                .alias("a"), F.col("m").alias("b"))
        after = settle(small.where("a <> b").distinct(), "links")
        # Done when every node hangs on one root and no root hangs on another.
        parents = after.groupBy("a").agg(F.count("*").alias("n"))
        roots = after.select(F.col("b").alias("a")).distinct()
        open_nodes = parents.where("n > 1").select("a").unionByName(parents.join(roots, "a", "left_semi").select("a"))
        edges = after
        if open_nodes.isEmpty():
            break
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
