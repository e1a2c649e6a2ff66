"""Order totals prepared for predictive models.

Stores, web shop and marketplace sell different things, so a total that is ordinary in
one channel is an outlier in another.  Each channel gets fences of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.text import trim_all
from quayside.operators.ranks import quantile, value_ranks
from quayside.sources.tables import RetailTables

REACH = 1.5


def treated_totals(orders: DataFrame, reach: float = REACH) -> DataFrame:
    """Every order with a total, its channel's fences, and the total moved to the nearer fence if it lies outside.

    The fences lie ``reach`` times the distance of the quartiles beyond them.  Spellings
    of a channel that differ in case or outer white space are one; orders without channel
    have fences of their own.
    """
    known = orders.where(F.col("total").isNotNull()).select(F.col("id").alias("order_id"), F.lower(trim_all(F.col("channel"))).alias("channel"), "total")
    quartiles = value_ranks(known, "channel", "total").groupBy(F.col("channel").alias("of")).agg(
        quantile("total", 0.25).alias("q1"), quantile("total", 0.75).alias("q3"))
    width = F.lit(float(reach)) * (F.col("q3") - F.col("q1"))
    fences = quartiles.select("of", (F.col("q1") - width).alias("lower_fence"), (F.col("q3") + width).alias("upper_fence"))
    total = F.col("total").cast("double")
    return known.join(fences, F.col("channel").eqNullSafe(F.col("of"))).select(
        "order_id", "channel", "total", "lower_fence", "upper_fence", ((total < F.col("lower_fence")) | (total > F.col("upper_fence"))).alias("is_outlier"),
        F.least(F.greatest(total, "lower_fence"), "upper_fence").alias("treated_total"))


# -- entry points ------------------------------------------------------------

def order_outlier_treatment_job(spark: SparkSession, folder: str) -> DataFrame:
    return treated_totals(RetailTables(spark, folder).orders)
