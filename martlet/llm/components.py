"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs every node's neighbours onto the smallest of them, first upwards, then
    downwards, until each component is a star around its smallest node. The rounds needed grow
    with the logarithm of the longest path. Minima are aggregated before they are joined back,
    so a node with very many links is no single task. Links with a null end are left out.
    """
    edges = links.select("a", "b").where("a <> b")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        upper = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a")
        edges = stored(lower.select("a", F.col("low").alias("b"))
                       .union(lower.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
