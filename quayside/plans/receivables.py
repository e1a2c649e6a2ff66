"""What customers still owe, by age of the order, and what they have overpaid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.functions.dates import as_date
from quayside.operators.changes import exact_distinct
from quayside.plans.orders import merge_order_feed
from quayside.session import shared_root
from quayside.sinks import staged
from quayside.sources.tables import RetailTables

#: Folder of the published balances, below the shared root, and their table's name.
RECEIVABLES, BALANCES = "receivables", "order_balances"
MONEY = "decimal(38,2)"


def order_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Total, paid amount and balance of every order that isn't canceled and has a total.

    Only approved payments count, and each once, however often its row was sent.
    """
    paid = exact_distinct(payments.where((F.col("status") == "approved") & F.col("order_id").isNotNull()).select("id", "order_id", "amount")).groupBy(
        "order_id").agg(F.sum("amount").cast(MONEY).alias("paid"))
    due = orders.where(F.col("total").isNotNull() & ~F.col("status").eqNullSafe("canceled")).select(
        F.col("id").alias("order_id"), "customer_id", as_date("placed_at").alias("day"), "total")
    return due.join(paid, "order_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0).cast(MONEY))).withColumn(
        "balance", (F.col("total") - F.col("paid")).cast(MONEY))


def aging(balances: DataFrame) -> DataFrame:
    """Per customer: open orders, what is owed in total and by age in days, and what is overpaid.

    Ages count from the latest order's day.  Customers whose orders are all settled have no row.
    """
    age = F.date_diff(F.col("latest"), F.col("day"))
    owed = F.col("balance") > 0

    def total(name: str, condition: Column, amount: Column = F.col("balance")) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(MONEY).alias(name)

    return balances.withColumn("latest", balances.agg(F.max("day")).scalar()).where("balance <> 0").groupBy("customer_id").agg(
        F.count_if(owed).alias("open_orders"), total("owed", owed), total("owed_30", owed & (age <= 30)), total("owed_60", owed & age.between(31, 60)),
        total("owed_90", owed & age.between(61, 90)), total("owed_older", owed & (age > 90)), total("overpaid", ~owed, -F.col("balance")))


# -- entry points ------------------------------------------------------------

def receivables_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the orders' balances and return what they come to per customer."""
    t = RetailTables(spark, folder)
    balances = order_balances(merge_order_feed(t.orders, t.revisions), t.table("payments"))
    return aging(staged.publish_table(spark, f"{shared_root(spark)}/{RECEIVABLES}", BALANCES, balances))
