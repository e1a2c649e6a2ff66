"""Grouped customer and category metrics.

Every aggregate here runs as a partial (map-side) aggregate followed by a
final one, so a hot key such as the walk-in customer only ever ships one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def revenue_frequency(orders: DataFrame, ids_unique: bool = False) -> DataFrame:
    """Revenue and distinct order count per customer, at order grain.

    ``revenue`` sums the non-null totals (null when there are none) and
    ``frequency`` counts distinct order ids.  The null customer is its own
    group.  When the caller knows order ids are unique (a snapshot with one
    row per order) ``ids_unique`` replaces the distinct count, which costs a
    shuffle of every order, by a plain count of ids.
    """
    freq = F.count("id") if ids_unique else F.count_distinct("id")
    return (orders.groupBy("customer_id")
                  .agg(F.sum("total").cast("decimal(38,2)").alias("revenue"),
                       freq.cast("bigint").alias("frequency")))


def with_average_ticket(df: DataFrame) -> DataFrame:
    """Add ``avg_ticket = revenue / frequency`` (unrounded double) and an exact
    decimal ``avg_ticket_exact`` for ranking without floating-point ties."""
    exact = F.try_divide(F.col("revenue").cast("decimal(24,2)"),
                         F.col("frequency").cast("decimal(18,0)"))
    return (df.withColumn("avg_ticket_exact", exact)
              .withColumn("avg_ticket", F.col("avg_ticket_exact").cast("double")))


def category_diversity(lines: DataFrame) -> DataFrame:
    """Distinct non-null categories bought per customer (0 when all are null)."""
    return (lines.groupBy("customer_id")
                 .agg(F.count_distinct("category_id").cast("bigint").alias("categories")))


def category_units(lines: DataFrame) -> DataFrame:
    """Units per category of lines that carry ``category_id`` and ``category_name``."""
    return (lines.groupBy("category_id", "category_name")
                 .agg(F.sum("quantity").cast("bigint").alias("units")))


def monthly_demand(lines: DataFrame) -> DataFrame:
    """Units per exact product name and month; months without sales have no row."""
    from quayside.functions.dates import month_start
    return (lines.where(F.col("product_name").isNotNull())
                 .groupBy("product_name", month_start("placed_at").alias("month"))
                 .agg(F.sum("quantity").cast("bigint").alias("actual")))
