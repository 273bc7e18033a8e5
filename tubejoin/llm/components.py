"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubejoin.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around: those above a node (large) or those below it and itself (small)."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = near.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("a", "_m").alias("_m"))
    joined = near.join(least, F.col("a") == F.col("_a"))
    if large:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        both = F.explode(F.array("a", "b")).alias("a")
        moved = joined.select(both, F.col("_m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node that it can reach.

    Links are written to the shared folder first and after each round: a star reads them several times, so their own plan
    must not be part of it. Rounds grow with the logarithm of the longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "component-links")
    seen = None
    while True:
        links = stored(_star(_star(links, True), False), "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
