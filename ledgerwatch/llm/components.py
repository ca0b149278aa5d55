"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b): component is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number of
    rounds grows with the logarithm of the longest path.  Every round is written,
    so a lost executor costs one round at most.
    """
    both = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x")
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        around = edges.select(both).select("x.*")
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        edges = (around.join(least, "node").where("other > node")
                 .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        handed = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        edges = stored(handed.select("x.*").where("a <> b").distinct(), "links")
