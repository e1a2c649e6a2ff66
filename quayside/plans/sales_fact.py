"""The curated sales table: one clean row per order line, with its share of the order's revenue.

Reports that start from raw exports each have to apply late order changes, drop
repeated lines and decide what to do with lines that point to nothing.  This job
does so once:

* the order feed is applied to the snapshot, so every line has its order's latest state;
* repeated lines count once;
* lines whose order, variant or product doesn't exist go to a side table that names
  the missing reference;
* an order's total is spread over its lines in proportion to their own totals.

Both tables are published together, and only if their lines add up to the distinct
lines of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.dates import as_date
from quayside.operators.changes import exact_distinct
from quayside.plans.orders import merge_order_feed
from quayside.session import fresh_folder, shared_root
from quayside.sinks import staged
from quayside.sources.tables import RetailTables

#: Folder of the published tables, below the shared root, and the tables' names.
SALES_TABLES = "sales-tables"
SALES, QUARANTINED = "sales", "quarantined_lines"


def checked_lines(items: DataFrame, orders: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with their product and ``missing``, the columns that point to nothing (null if none).

    Later references are only looked up if the earlier ones exist, so at most the order
    and one of variant and product are named.
    """
    lines = exact_distinct(items.select(F.col("id").alias("line_id"), "order_id", "product_variant_id", "quantity", "line_total"))
    variant = variants.select(F.col("id").alias("product_variant_id"), "product_id", F.lit(True).alias("has_variant"))
    product = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_id", F.lit(True).alias("has_product"))
    order = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("has_order"))
    absent = [F.when(F.col("has_order").isNull(), "order_id"),
              F.when(F.col("has_variant").isNull(), "product_variant_id").when(F.col("has_product").isNull(), "product_id")]
    return (lines.join(variant, "product_variant_id", "left").join(product, "product_id", "left").join(order, "order_id", "left")
            .withColumn("missing", F.nullif(F.concat_ws(",", *absent), F.lit(""))).drop("has_variant", "has_product", "has_order"))


def spread_revenue(lines: DataFrame, orders: DataFrame, *more: str) -> DataFrame:
    """Lines with their order's state and ``revenue``, their part of the order's total.

    Revenue is null when the order has no total or its lines add up to 0 (or are all
    null).  The lines' sums meet the orders first, so an order with very many lines
    sends one sum per task.  ``more`` names further columns of the lines to keep.
    """
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("lines_total"))
    head = orders.select(F.col("id").alias("order_id"), "customer_id", "channel", "status", as_date("placed_at").alias("day"), "total").join(sums, "order_id")
    part = F.try_divide(F.col("total").cast("double") * F.col("line_total").cast("double"), F.col("lines_total").cast("double"))
    return lines.join(head, "order_id").select(
        "line_id", "order_id", "customer_id", "channel", "status", "day", "product_id", "product_name", "category_id",
        "quantity", "line_total", part.alias("revenue"), *more)


def current_sales(tables: RetailTables, *more: str) -> DataFrame:
    """The rows of the sales table, computed from the exports without publishing anything."""
    orders = merge_order_feed(tables.orders, tables.revisions)
    lines = checked_lines(tables.items, orders, tables.variants, tables.products)
    return spread_revenue(lines.where("missing is null"), orders, *more)


def build_sales_tables(spark: SparkSession, orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame,
                       target: str) -> DataFrame:
    """Write and publish the sales table and the quarantined lines below ``target``; returns the sales table.

    ``orders`` has one row per order and is read twice.  Readers see the tables of the
    latest complete run (:func:`~quayside.sinks.staged.read_published`).  Raises, and
    publishes nothing, if the lines of both tables aren't the distinct lines.
    """
    run_id, run = staged.new_run(target)
    checked_lines(items, orders, variants, products).write.parquet(f"{run}/staging/lines")
    lines = spark.read.parquet(f"{run}/staging/lines")
    spread_revenue(lines.where("missing is null").drop("missing"), orders).write.parquet(staged.table_path(run, SALES))
    lines.where("missing is not null").select("line_id", "order_id", "product_variant_id", "product_id", "quantity", "line_total", "missing").write.parquet(
        staged.table_path(run, QUARANTINED))
    sales, quarantined = (spark.read.parquet(staged.table_path(run, name)) for name in (SALES, QUARANTINED))
    check_balance(sales.count(), quarantined.count(), exact_distinct(items.select("id", "order_id", "product_variant_id", "quantity", "line_total")).count())
    staged.publish(spark, target, run_id, run)
    return sales


def check_balance(written: int, quarantined: int, distinct: int) -> None:
    if written + quarantined != distinct:
        raise RuntimeError(f"{written} sales lines and {quarantined} quarantined lines are not the {distinct} distinct lines; nothing published")


# -- entry points ------------------------------------------------------------

def sales_fact_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the order feed, then build and publish the sales table; returns it."""
    t = RetailTables(spark, folder)
    merged = fresh_folder(spark, "orders-merged")
    merge_order_feed(t.orders, t.revisions).write.parquet(merged)
    return build_sales_tables(spark, spark.read.parquet(merged), t.items, t.variants, t.products, f"{shared_root(spark)}/{SALES_TABLES}")
