"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node that has an edge: node, component (its smallest node).

    `edges` has long columns a and b, in any direction and repeated at will.
    Nodes are linked ever closer to the smallest node around them: first each
    node's larger neighbours, then its smaller ones, move to its smallest
    neighbour. The number of turns grows with the logarithm of the longest path.
    Each turn is written to the shared folder.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(larger.where("a <> b").distinct(), "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(
            smaller.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = links.groupBy("b").count().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
