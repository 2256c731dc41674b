"""Connected components of a graph given as edges, without bringing it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) with the smallest node that each node of ``edges`` (a, b) can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours and itself.  The graph shrinks to one star per component in a
    number of steps that grows with the logarithm of its size.
    """
    checkpoint_root(edges.sparkSession)
    # Edges go from the larger to the smaller node.
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
