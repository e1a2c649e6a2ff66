"""Parent-pointer hierarchies: ancestors at any depth and subtree rollups.

The closure (every node with each of its ancestors and the distance) doubles
the length of the known paths in every step, so a chain of a thousand levels
takes ten joins.  A parent id that is not a node ends a chain, as does a null
parent.  A cycle is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.session import fresh_folder


def closure(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """``(node, ancestor, distance)`` for every node and each of its ancestors,
    itself included at distance 0."""
    spark, folder = nodes.sparkSession, fresh_folder(nodes.sparkSession, "ancestors")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")  # each step uses the last one twice
        return spark.read.parquet(f"{folder}/{name}")

    known = nodes.select(F.col(node).alias("n")).distinct()
    paths = stored(known.select("n", F.col("n").alias("a"), F.lit(0).alias("d")), "paths-0")
    jumps = stored(nodes.select(F.col(node).alias("n"), F.col(parent).alias("a"))
                   .join(known.withColumnRenamed("n", "a"), "a").select("n", "a").distinct(), "jumps-0")
    length, total = 1, paths.count()
    while not jumps.isEmpty():
        if length > total:
            raise ValueError(f"{node} {jumps.first()['n']} is among its own ancestors")
        further = jumps.select("n", F.col("a").alias("via"))
        paths = stored(paths.union(further.join(paths.withColumnRenamed("n", "via"), "via").select(
            "n", "a", F.col("d") + length)), f"paths-{2 * length}")
        jumps = stored(further.join(jumps.withColumnRenamed("n", "via"), "via").select("n", "a"), f"jumps-{2 * length}")
        length *= 2
    return paths.groupBy("n", "a").agg(F.min("d").alias("d")).select(
        F.col("n").alias(node), F.col("a").alias("ancestor"), F.col("d").alias("distance"))


def rollup(nodes: DataFrame, values: DataFrame, node: str = "id", parent: str = "parent_id",
           value: str = "value") -> DataFrame:
    """Per node: ``root_id``, ``depth``, own value and the subtree total.

    ``values`` holds ``(node, value)`` rows, already aggregated per node.
    """
    clo = closure(nodes, node, parent)
    own = values.groupBy(node).agg(F.sum(value).alias("own"))
    depth = clo.groupBy(node).agg(F.max("distance").alias("depth"),
                                  F.max_by("ancestor", "distance").alias("root_id"))
    tree = (clo.join(own, node, "left")
               .groupBy(F.col("ancestor").alias(node))
               .agg(F.coalesce(F.sum("own"), F.lit(0)).alias("tree")))
    return (nodes.select(node).distinct().join(depth, node).join(own, node, "left").join(tree, node)
                 .select(node, "root_id", "depth", F.coalesce("own", F.lit(0)).alias("own"), "tree"))
