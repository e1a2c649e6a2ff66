"""Customer retention: who comes back, and what they spend, by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.functions.dates import month_start
from quayside.sources.tables import RetailTables


def retention(orders: DataFrame) -> DataFrame:
    """The cohort triangle: a row for each month of first purchase and each month since.

    Months without returning customers are there with zeros, up to the last month of any
    order.  Orders without customer are left out; null totals add nothing.
    """
    # A customer has one row a month from here on, however many orders they placed.
    monthly = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_start("placed_at").alias("month"))
               .agg(F.sum("total").cast("decimal(38,2)").alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    activity = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active"), F.sum("spent").cast("decimal(38,2)").alias("revenue"))
    whole = Window.partitionBy()  # one row per cohort
    cohorts = activity.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("cohort_size"), F.max("month").alias("last"))
    months = cohorts.withColumn("last", F.max("last").over(whole)).select(
        "cohort_month", "cohort_size", F.posexplode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("months_after", "month"))
    active = F.coalesce("active", F.lit(0).cast("bigint"))
    return months.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_after", "cohort_size", active.alias("active"), (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"))


# -- entry points ------------------------------------------------------------

def customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return retention(RetailTables(spark, folder).orders)
