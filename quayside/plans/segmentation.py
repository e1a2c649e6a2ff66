"""Elite customer segmentation.

Customers are ranked by average ticket (order revenue divided by the number
of distinct orders) among those whose purchases span at least a minimum
number of product categories.  The analysis then looks at what that elite
cohort buys: units per category, and the single category where it buys most.

Revenue comes from the orders alone and is aggregated before any join with
lines, so an order is never counted once per line and orders without lines
still count.  The cohort is at most ``k`` rows, which bounds the broadcast
used to restrict the line table to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.functions.dates import month_start
from quayside.operators.metrics import (category_diversity, category_units, revenue_frequency,
                                        with_average_ticket)
from quayside.operators.sales import sales_lines_of, with_category_names
from quayside.sources.tables import RetailTables

MIN_CATEGORIES = 13
TOP_K = 10


def customer_metrics(orders: DataFrame, lines: DataFrame, ids_unique: bool = False) -> DataFrame:
    """Per customer with orders and sales lines: revenue, frequency, average
    ticket and category breadth."""
    rf = revenue_frequency(orders.where(F.col("customer_id").isNotNull()), ids_unique)
    div = category_diversity(lines.where(F.col("customer_id").isNotNull()))
    return with_average_ticket(rf.join(div, "customer_id"))


def eligible_customers(metrics: DataFrame, min_categories: int = MIN_CATEGORIES) -> DataFrame:
    """Customers whose purchases span at least ``min_categories`` categories."""
    return metrics.where(F.col("categories") >= F.lit(min_categories))


def _ticket_order():
    return [F.col("avg_ticket_exact").desc_nulls_first(), F.col("customer_id").asc()]


def elite_customers(metrics: DataFrame, min_categories: int = MIN_CATEGORIES,
                    k: int = TOP_K) -> DataFrame:
    """The ``k`` eligible customers with the highest average ticket.

    A null ticket ranks first and the lower id wins a tie.  The top-k runs as
    a distributed take-ordered; only ``k`` rows reach the final ranking.
    """
    top = eligible_customers(metrics, min_categories).orderBy(*_ticket_order()).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*_ticket_order())))
               .select(F.col("rank").cast("int"), "customer_id", "avg_ticket", "categories"))


def cohort_lines(cohort: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales lines of the cohort's customers with their category name.

    The cohort has at most ``k`` rows, so it is broadcast into a semi join.
    """
    members = F.broadcast(cohort.select("customer_id"))
    mine = lines.join(members, "customer_id", "left_semi")
    return with_category_names(mine, categories).select(
        "line_id", "customer_id", "category_id", "category_name", "quantity")


def category_ranking(lines_with_names: DataFrame) -> DataFrame:
    """Units per category ranked by units (null first, ties to the lower id), with share."""
    units = category_units(lines_with_names)
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("units").desc_nulls_first(), F.col("category_id").asc())
    return (units.withColumn("share", F.try_divide(F.col("units").cast("double"),
                                                   F.sum("units").over(everything).cast("double")))
                 .withColumn("rank", F.row_number().over(order).cast("int"))
                 .select("category_id", "category_name", "units", "share", "rank"))


def elite_analysis(tables: RetailTables, min_categories: int = MIN_CATEGORIES, k: int = TOP_K):
    """The cohort and its lines, sharing one sales-line plan."""
    lines = sales_lines_of(tables)
    metrics = customer_metrics(tables.orders, lines, ids_unique=True)
    cohort = elite_customers(metrics, min_categories, k)
    return metrics, cohort, cohort_lines(cohort, lines, tables.categories)


def elite_category_quantities(tables: RetailTables, min_categories: int = MIN_CATEGORIES,
                              k: int = TOP_K) -> DataFrame:
    """Quantity per cohort customer and category, from one pass over the lines.

    Lines are added up per customer and category.  These few rows a customer
    give the breadth that the cohort is chosen by, and come along with it.
    """
    lines = sales_lines_of(tables).where(F.col("customer_id").isNotNull())
    per_category = lines.groupBy("customer_id", "category_id").agg(F.sum("quantity").alias("quantity"))
    bought = per_category.groupBy("customer_id").agg(
        F.count("category_id").alias("categories"), F.collect_list(F.struct("category_id", "quantity")).alias("bought"))
    rf = revenue_frequency(tables.orders.where(F.col("customer_id").isNotNull()), ids_unique=True)
    cohort = eligible_customers(with_average_ticket(rf.join(bought, "customer_id")), min_categories)
    return with_category_names(cohort.orderBy(*_ticket_order()).limit(k).select("customer_id", F.inline("bought")),
                               tables.categories)


def elite_cohort_trend(tables: RetailTables, min_categories: int = MIN_CATEGORIES, k: int = TOP_K) -> DataFrame:
    """The cohort's revenue and category mix per month with orders.

    The cohort is chosen once over all data.  Customers and revenue come from
    the orders and repeat on each category's row; a month without category
    lines has one row without category.
    """
    _, cohort, _ = elite_analysis(tables, min_categories, k)
    chosen = cohort.select("customer_id").collect()  # k rows
    members = F.broadcast(tables.spark.createDataFrame(chosen, cohort.select("customer_id").schema))
    month = month_start("placed_at").alias("month")
    months = tables.orders.join(members, "customer_id", "left_semi").groupBy(month).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.sum("total").cast("decimal(38,2)").alias("month_revenue"))
    mine = with_category_names(sales_lines_of(tables).join(members, "customer_id", "left_semi"), tables.categories)
    mix = mine.groupBy(month, "category_id", "category_name").agg(F.sum("quantity").cast("bigint").alias("units"))
    everything = F.sum("units").over(Window.partitionBy("month"))
    share = F.try_divide(F.col("units").cast("double"), everything.cast("double"))
    return months.join(mix.withColumn("unit_share", share), "month", "left").select(
        "month", "category_id", "category_name", "units", "unit_share", "active_customers", "month_revenue")


def elite_top_category(tables: RetailTables, min_categories: int = MIN_CATEGORIES,
                       k: int = TOP_K, n: int = 1) -> DataFrame:
    """The category where the elite cohort bought most units; one without any known quantity comes first."""
    units = category_units(elite_category_quantities(tables, min_categories, k))
    return (units.orderBy(F.col("units").desc_nulls_first(), F.col("category_id").asc())
                 .limit(n).select("category_id", "category_name", "units"))


# -- entry points ------------------------------------------------------------

def elite_top_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return elite_top_category(RetailTables(spark, folder))


def elite_top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    _, cohort, _ = elite_analysis(RetailTables(spark, folder))
    return cohort


def elite_category_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_ranking(elite_category_quantities(RetailTables(spark, folder)))


def elite_cohort_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return elite_cohort_trend(RetailTables(spark, folder))


def join_cohort_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, lines = elite_analysis(RetailTables(spark, folder))
    return lines


def join_customer_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    m = customer_metrics(t.orders, sales_lines_of(t), ids_unique=True)
    return m.select("customer_id", "revenue", "frequency", "avg_ticket", "categories")


def filter_min_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    lines = sales_lines_of(t).where(F.col("customer_id").isNotNull())
    return eligible_customers(category_diversity(lines))


def project_average_ticket_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    rf = revenue_frequency(t.orders.where(F.col("customer_id").isNotNull()), ids_unique=True)
    return with_average_ticket(rf).select("customer_id", "revenue", "frequency", "avg_ticket")


def agg_revenue_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_frequency(RetailTables(spark, folder).orders, ids_unique=True)


def agg_category_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_diversity(sales_lines_of(RetailTables(spark, folder)))


def agg_category_units_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return category_units(with_category_names(sales_lines_of(t), t.categories))


def join_sales_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_lines_of(RetailTables(spark, folder))
