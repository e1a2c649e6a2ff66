"""Exact ranks within groups, however many rows a group has.

Ranking all customers or all orders of a channel with one window would sort them
in one task.  Here equal values are counted first, ranges of values of about equal
size are ranked apart, and only the sizes of the ranges are added up per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def value_ranks(df: DataFrame, by: str, value: str, ranges: int | None = None) -> DataFrame:
    """One row per group and distinct value: ``by``, ``value``, ``times``, ``below`` and ``size``.

    ``times`` is how often the value occurs, ``below`` how many rows of the group have a
    smaller one, ``size`` the rows of the group.  Null values are left out; a null group
    is a group like any other.
    """
    ranges = ranges or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("times"))
    cuts = counts.groupBy(F.col(by).alias("_by")).agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10000).alias("_cuts"))
    ranged = counts.join(cuts, F.col(by).eqNullSafe(F.col("_by"))).select(
        by, value, "times", F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_range"))
    group = Window.partitionBy("_by")
    sizes = ranged.groupBy(F.col(by).alias("_by"), F.col("_range").alias("_part")).agg(F.sum("times").alias("_rows")).select(
        "_by", "_part", F.sum("_rows").over(group).alias("size"),
        (F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")).alias("_start"))
    within = Window.partitionBy(by, "_range").orderBy(value)
    return ranged.join(sizes, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_range") == F.col("_part"))).select(
        by, value, "times", (F.col("_start") + F.sum("times").over(within) - F.col("times")).alias("below"), "size")


def quantile(value: str, share: float) -> Column:
    """Aggregate over a group of :func:`value_ranks`: the exact quantile, linear between neighbouring values."""
    place = F.lit(share) * (F.col("size") - 1)
    at = lambda rank: F.max(F.when((rank >= F.col("below")) & (rank < F.col("below") + F.col("times")), F.col(value).cast("double")))
    low, high = at(F.floor(place)), at(F.ceil(place))
    return low + F.max(place - F.floor(place)) * (high - low)
