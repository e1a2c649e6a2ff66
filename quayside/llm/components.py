"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.llm.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) of all linked nodes.

    ``links`` has columns a and b.  Every round ties each node's neighbours to
    the smallest of them, which at least halves the longest path, and writes the
    links to the shared folder.  Nodes with themselves as root have a row too.
    """
    scratch = Scratch(links.sparkSession, "components")
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        stars = scratch.store(stars, str(turn))
        if turn:
            scratch.remove(str(turn - 1))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        turn += 1
        if now == before:
            break
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
        stars = (both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least).where("a > b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b")).distinct()
