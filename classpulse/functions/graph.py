"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.session import materialize


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a root or has one link, which leads to a root; links run from ``a`` down to ``b``."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.max("down").alias("down"), F.count("*").alias("links"))
    return nodes.where("down = 1 and links > 1").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Alternates two steps, each a grouped minimum: neighbours larger than a node,
    then those not larger, are linked to the smallest neighbour instead. The
    links end as stars after a number of rounds that grows with the logarithm of
    the graph's diameter; links that are stars already take none. Each round is
    checkpointed.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = small.unionByName(smallest.select("a", F.col("root").alias("b"))).where("a <> b").distinct()
        links = materialize(small)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
