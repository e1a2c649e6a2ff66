"""What products bring in once returns and costs are taken off.

Both reports start from the lines of the curated sales table: late order changes
are applied, repeated lines count once, and revenue is each line's part of its order's
total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quayside.functions.dates import month_start
from quayside.plans.sales_fact import current_sales
from quayside.sources.tables import RetailTables

UNITS = "decimal(38,3)"


def _sum(column: Column, kind: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def returned_lines(returns: DataFrame, return_items: DataFrame) -> DataFrame:
    """Units and refunds of completed returns per order line: ``line_id``, ``returned``, ``refunded``."""
    done = returns.where(F.col("status") == "completed").select(F.col("id").alias("return_id"))
    return return_items.where(F.col("order_item_id").isNotNull()).join(done, "return_id").groupBy(F.col("order_item_id").alias("line_id")).agg(
        F.sum("quantity").alias("returned"), F.sum(F.col("quantity") * F.col("unit_refund_amount")).alias("refunded"))


def net_sales(sales: DataFrame, returned: DataFrame) -> DataFrame:
    """Units and revenue per product name and month of sale, before and after returns.

    ``returned`` has one row per line, so a line that comes back in parts is still sold
    once.  Goods handed out in exchange aren't sales.
    """
    sums = sales.join(returned, "line_id", "left").groupBy("product_name", month_start("day").alias("month")).agg(
        _sum(F.col("quantity"), "bigint").alias("units"), _sum(F.col("returned"), UNITS).alias("returned_units"),
        _sum(F.col("revenue"), "double").alias("revenue"), _sum(F.col("refunded"), "double").alias("refunds"))
    return sums.select("product_name", "month", "units", "returned_units", (F.col("units") - F.col("returned_units")).cast(UNITS).alias("net_units"),
                       "revenue", "refunds", (F.col("revenue") - F.col("refunds")).alias("net_revenue"))


def profitability(sales: DataFrame, variants: DataFrame) -> DataFrame:
    """Revenue, cost and profit per product, with its class by share of revenue.

    Lines without known cost count in ``uncosted_revenue`` and stay out of profit and
    margin.  Products that make up the first 80% of revenue are in class A, those up to
    95% in B, the others in C.  ``sales`` needs the lines' ``product_variant_id``.
    """
    costs = variants.select(F.col("id").alias("product_variant_id"), "cost_price")
    cost = (F.col("quantity") * F.col("cost_price")).cast("double")
    amount = lambda condition, value: _sum(F.when(condition, value), "double")
    products = sales.join(costs, "product_variant_id").groupBy("product_id").agg(
        F.first("product_name").alias("product_name"), _sum(F.col("revenue"), "double").alias("revenue"),
        amount(cost.isNull(), F.col("revenue")).alias("uncosted_revenue"), amount(cost.isNotNull(), F.col("revenue")).alias("costed"),
        amount(F.col("revenue").isNotNull(), cost).alias("cost"))
    # One row per product of the catalog is ranked here.
    before = Window.orderBy(F.col("revenue").desc(), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("revenue").over(Window.partitionBy())
    ahead = F.coalesce(F.sum("revenue").over(before), F.lit(0.0))
    profit = F.col("costed") - F.col("cost")
    return products.withColumn("whole", whole).withColumn("ahead", ahead).select(
        "product_id", "product_name", "revenue", "uncosted_revenue", "cost", profit.alias("profit"), F.try_divide(profit, "costed").alias("margin"),
        F.when(F.col("whole") > 0, F.when(F.col("ahead") < 0.8 * F.col("whole"), "A").when(F.col("ahead") < 0.95 * F.col("whole"), "B").otherwise("C"))
        .alias("abc_class"))


# -- entry points ------------------------------------------------------------

def net_sales_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return net_sales(current_sales(t), returned_lines(t.table("returns"), t.table("return_items")))


def product_profitability_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return profitability(current_sales(t, "product_variant_id"), t.variants)
