"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.session import fresh_folder


def linked_by_keys(keyed: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """Links ``(a, b)``, a > b, of every node with the lowest node that has the same key.

    That is one link per node and key, not one per pair, so a key that very many nodes
    share is no problem.  Null keys link nothing.
    """
    known = keyed.where(F.col(key).isNotNull()).select(F.col(node).alias("a"), F.col(key).alias("key"))
    lowest = known.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return known.join(lowest, "key").where("a > b").select("a", "b").distinct()


def groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that isn't its group's lowest, which is the root.

    Each step links a node's neighbours with the lowest of them instead, which shortens
    all chains by half or more.  It ends once every node is linked with its root only.
    """
    spark, folder, step = links.sparkSession, fresh_folder(links.sparkSession, "groups"), 0
    while True:
        links.write.parquet(f"{folder}/{step}")  # each step reads the last one several times
        links = spark.read.parquet(f"{folder}/{step}")
        inner = links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi")
        several = links.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        if inner.isEmpty() and several.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        around = links.union(links.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = around.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).where("a > b").distinct()
        step += 1
