"""Orders that weren't paid in time, from a stream of orders and a stream of payments.

An order can arrive before or after its payments, and either can be days late.  So the
stream keeps one small row per order: its latest state and its first payment.  Every
change of that row is written, and the report reads each order's latest row.  A late
payment thereby withdraws an order that was reported before.  The state has no expiry
for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming import commits

DAYS_TO_PAY = 3

_HEAD = "struct<updated_at:timestamp_ntz,placed_at:timestamp_ntz,customer_id:bigint,total:decimal(14,2),status:string>"


def payment_states(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id in either table: ``head``, the latest row of the order, and ``first_paid_at``.

    Only approved payments with a time count.  Repeated rows change nothing.
    """
    heads = orders.select(F.col("id").alias("order_id"), F.struct("updated_at", "placed_at", "customer_id", "total", "status").cast(_HEAD).alias("head"),
                          F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    paid = payments.where((F.col("status") == "approved") & F.col("paid_at").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", F.lit(None).cast(_HEAD).alias("head"), "paid_at")
    return heads.union(paid).groupBy("order_id").agg(F.max("head").alias("head"), F.min("paid_at").alias("first_paid_at"))


def unpaid(states: DataFrame, days: int = DAYS_TO_PAY) -> DataFrame:
    """Orders without payment within ``days`` days, canceled ones aside, once that time has passed.

    What time it is, the latest order tells.
    """
    orders = states.where(F.col("head").isNotNull()).select("order_id", "head.*", "first_paid_at")
    due = F.col("placed_at") + F.expr(f"INTERVAL {int(days)} DAYS")
    late = F.col("first_paid_at").isNull() | (F.col("first_paid_at") > due)
    return orders.where(late & ~F.col("status").eqNullSafe("canceled") & (due <= orders.agg(F.max("placed_at")).scalar())).select(
        "order_id", "customer_id", "total", "placed_at", "first_paid_at")


def start(spark: SparkSession, orders_dir: str, orders_schema, payments_dir: str, payments_schema, out_root: str, checkpoint: str,
          available_now: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Follow both folders and write every order's payment state as it changes.

    Started again with the same checkpoint, the stream goes on where it ended.
    """
    states = payment_states(spark.readStream.schema(orders_schema).parquet(orders_dir), spark.readStream.schema(payments_schema).parquet(payments_dir))
    writer = states.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(commits.batch_writer(out_root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def results(spark: SparkSession, out_root: str, days: int = DAYS_TO_PAY) -> DataFrame:
    """The unpaid orders as of the last batch."""
    written = commits.read_committed(spark, out_root)
    if written is None:
        written = spark.createDataFrame([], f"order_id bigint, head {_HEAD}, first_paid_at timestamp_ntz, batch_id bigint")
    latest = written.groupBy("order_id").agg(F.max_by(F.struct("head", "first_paid_at"), "batch_id").alias("state"))
    return unpaid(latest.select("order_id", "state.*"), days)
