"""Data-quality reports on customers and orders.

* Duplicate customers: the same person registered under several ids with one
  tax id, written with or without punctuation.  Tax ids are reduced to their
  letters and digits; every customer whose key is shared is listed with the
  size of its group (an aggregate joined back, so a key shared by very many
  customers is counted map-side and split by adaptive skew handling).
* Channel spelling: order counts and revenue per channel as stored next to
  its trimmed, lower-cased form, sizing drift such as ``POS`` or ``pos ``.
* Late-created orders: per month and channel, the orders created more than
  a number of days after they were placed and their share.
* Value per person: revenue, orders and average ticket after merging the
  customer ids that share a normalized tax id, and the elite ranking by
  person.  Orders are aggregated per
  customer first (map-side, so the walk-in customer's many orders are one
  partial row per task), and only those per-customer rows meet the
  customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.dates import month_start
from quayside.functions.text import trim_all
from quayside.operators.metrics import revenue_frequency
from quayside.sources.tables import RetailTables

LATE_DAYS = 7


def person_key(customers: DataFrame) -> DataFrame:
    """``(customer_id, person_key)``: the normalized tax id, or the customer
    id itself when the tax id is missing or blank."""
    tax = F.upper(F.regexp_replace("tax_id", "[^0-9A-Za-z]", ""))
    key = F.when(tax.isNotNull() & (tax != F.lit("")), F.concat(F.lit("tax:"), tax)) \
           .otherwise(F.concat(F.lit("id:"), F.col("id").cast("string")))
    return customers.select(F.col("id").alias("customer_id"), key.alias("person_key"))


def value_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average ticket per person."""
    per_customer = revenue_frequency(orders.where(F.col("customer_id").isNotNull()), ids_unique=True)
    joined = per_customer.join(person_key(customers), "customer_id")
    grouped = (joined.groupBy("person_key")
                     .agg(F.count("*").cast("bigint").alias("customers"),
                          F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                          F.sum("frequency").cast("bigint").alias("frequency")))
    ticket = F.try_divide(F.col("revenue").cast("decimal(24,2)"), F.col("frequency").cast("decimal(18,0)"))
    return grouped.withColumn("avg_ticket", ticket.cast("double"))


def elite_by_person(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                    min_categories: int = 13, k: int = 10) -> DataFrame:
    """The elite ranking with customer ids merged into persons.

    Revenue and distinct orders come from :func:`value_by_person`; category
    breadth counts distinct categories over the lines of all of a person's
    ids.  The ``k`` persons with the highest average ticket among those
    reaching ``min_categories`` are ranked, ties to the lower key.
    """
    from pyspark.sql import Window
    keys = person_key(customers)
    value = value_by_person(orders, customers)
    breadth = (lines.where(F.col("customer_id").isNotNull()).select("customer_id", "category_id").distinct()
                    .join(keys, "customer_id")
                    .groupBy("person_key").agg(F.count_distinct("category_id").cast("bigint").alias("categories")))
    order = [F.col("avg_ticket").desc_nulls_first(), F.col("person_key").asc()]
    top = (value.join(breadth, "person_key").where(F.col("categories") >= F.lit(min_categories))
                .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "person_key", "customers", "avg_ticket", "categories")


def duplicate_tax_ids(customers: DataFrame) -> DataFrame:
    """Customers sharing a normalized tax id: ``(tax_key, customer_id, customers)``."""
    keyed = (customers.select(F.upper(F.regexp_replace("tax_id", "[^0-9A-Za-z]", "")).alias("tax_key"),
                              F.col("id").alias("customer_id"))
                      .where(F.col("tax_key").isNotNull() & (F.col("tax_key") != F.lit(""))))
    shared = (keyed.groupBy("tax_key").agg(F.count("*").alias("customers"))
                   .where(F.col("customers") > F.lit(1)))
    return keyed.join(shared, "tax_key").select("tax_key", "customer_id",
                                                F.col("customers").cast("bigint"))


def channel_spelling(orders: DataFrame) -> DataFrame:
    """Orders and revenue per channel as stored, with its normalized form."""
    return (orders.groupBy("channel")
                  .agg(F.count("*").cast("bigint").alias("orders"),
                       F.sum("total").cast("decimal(38,2)").alias("revenue"))
                  .select("channel", F.lower(trim_all(F.col("channel"))).alias("channel_normalized"),
                          "orders", "revenue"))


def late_created(orders: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per month of placement and channel: orders, late-created orders, share."""
    late = F.col("created_at") > F.col("placed_at") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    return (orders.groupBy(month_start("placed_at").alias("month"), "channel")
                  .agg(F.count("*").cast("bigint").alias("orders"),
                       F.count_if(late).cast("bigint").alias("late_orders"))
                  .withColumn("late_share", F.col("late_orders") / F.col("orders")))


# -- entry points ------------------------------------------------------------

def customer_duplicate_tax_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_tax_ids(RetailTables(spark, folder).customers)


def channel_spelling_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_spelling(RetailTables(spark, folder).orders)


def customer_value_by_person_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return value_by_person(t.orders, t.customers)


def elite_by_person_job(spark: SparkSession, folder: str) -> DataFrame:
    from quayside.operators.sales import sales_lines_of
    t = RetailTables(spark, folder)
    return elite_by_person(t.orders, sales_lines_of(t), t.customers)


def late_created_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_created(RetailTables(spark, folder).orders)
