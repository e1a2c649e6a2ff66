"""Comparisons that finance asks for once late order changes are in.

* Invoices against orders: what was invoiced, order by order, next to the order's
  current total.
* Restated revenue: each month's revenue as first reported, and what changed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.functions.dates import month_start
from quayside.operators.changes import latest_versions
from quayside.plans.ingest import load_file
from quayside.plans.orders import merge_order_feed
from quayside.sources.tables import RetailTables

AUTHORIZED = "authorized"
MONEY = "decimal(38,2)"


def invoice_gaps(orders: DataFrame, invoices: DataFrame, status: str = AUTHORIZED) -> DataFrame:
    """One row per order id of ``orders`` (one row each) or of the invoices with exactly ``status``.

    ``outcome`` is ``no_order``, ``no_invoice``, ``match`` or ``mismatch``; a gap that
    can't be told because an amount is missing is a mismatch.  Invoices without order id
    share one row.
    """
    billed = (invoices.where(F.col("status") == F.lit(status)).groupBy(F.col("order_id").cast("bigint").alias("order_id"))
              .agg(F.count("*").alias("invoices"), F.sum("total_amount").cast(MONEY).alias("invoiced")))
    heads = orders.select(F.col("id").alias("order_id"), F.col("total").alias("order_total"), F.lit(True).alias("known"))
    gap = (F.col("invoiced") - F.col("order_total")).cast(MONEY)
    outcome = (F.when(F.col("known").isNull(), "no_order").when(F.col("invoices").isNull(), "no_invoice")
               .when(gap == 0, "match").otherwise("mismatch"))
    return heads.join(billed, "order_id", "full").select(
        "order_id", "order_total", F.coalesce("invoices", F.lit(0).cast("bigint")).alias("invoices"), "invoiced", gap.alias("gap"),
        outcome.alias("outcome"))


def restated_revenue(reported: DataFrame, feed: DataFrame) -> DataFrame:
    """Monthly revenue of the ``reported`` orders and after applying the ``feed``, with the change by cause.

    late: orders that only the feed has; correction: all other changes, such as other
    totals and months; canceled and returned: what is in the current revenue and doesn't
    last.  An order counts in the month of the version concerned; null totals add nothing.
    """
    amount = F.coalesce(F.col("total").cast(MONEY), F.lit(0).cast(MONEY))
    none = F.lit(0).cast(MONEY)
    part = lambda condition: F.when(condition, amount).otherwise(none)
    before = reported.select(month_start("placed_at").alias("month"), amount.alias("reported_revenue"), *(none.alias(f"{name}_revenue") for name in _PARTS))
    after = latest_versions(reported, feed, added="late").select(
        month_start("placed_at").alias("month"), none.alias("reported_revenue"), amount.alias("current_revenue"), part(F.col("late")).alias("late_revenue"),
        part(F.col("status") == "canceled").alias("canceled_revenue"), part(F.col("status") == "returned").alias("returned_revenue"))
    sums = before.union(after).groupBy("month").agg(*(_total(f"{name}_revenue") for name in ("reported", *_PARTS)))
    return sums.select(
        "month", "reported_revenue", "late_revenue", (F.col("current_revenue") - F.col("reported_revenue") - F.col("late_revenue")).cast(MONEY).alias("correction"),
        "current_revenue", "canceled_revenue", "returned_revenue",
        (F.col("current_revenue") - F.col("canceled_revenue") - F.col("returned_revenue")).cast(MONEY).alias("net_revenue"))


_PARTS = "current", "late", "canceled", "returned"


def _total(column: str) -> Column:
    return F.sum(column).cast(MONEY).alias(column)


# -- entry points ------------------------------------------------------------

def invoice_order_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return invoice_gaps(merge_order_feed(t.orders, t.revisions), load_file(t.csv_lines, "fiscal_invoices.csv"))


def revenue_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return restated_revenue(t.orders, t.revisions)
