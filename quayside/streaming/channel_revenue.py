"""Running daily revenue per channel from a stream of orders.

An order is too late when it was created more than ``late_days`` after it
was placed; such orders go to a side table and count nowhere else.  The
other orders update a running aggregate per (placement day, channel), kept
in the stream's state store and written after every micro-batch with the
exactly-once batch writer.  The reported value of a key is the one written
by the latest batch that touched it.  State holds one row per day and
channel, so it stays small however many orders arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming import commits

LATE_DAYS = 7


def too_late(late_days: int = LATE_DAYS) -> Column:
    return F.col("created_at") > F.col("placed_at") + F.expr(f"INTERVAL {int(late_days)} DAYS")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (placement day, channel) of on-time orders."""
    return (orders.groupBy(F.to_date("placed_at").alias("day"), "channel")
                  .agg(F.count("*").cast("bigint").alias("orders"),
                       F.sum("total").cast("decimal(38,2)").alias("revenue")))


def start(spark: SparkSession, orders_dir: str, schema, out_root: str, checkpoint_root: str,
          late_days: int = LATE_DAYS, available_now: bool = False,
          interval: str = "30 seconds") -> list[StreamingQuery]:
    """Start the late-order side table and the running daily aggregate."""
    src = spark.readStream.schema(schema).parquet(orders_dir)
    late = too_late(late_days)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)

    side = trig(src.where(late).writeStream.format("parquet")
                   .option("checkpointLocation", f"{checkpoint_root}/late").outputMode("append"))
    agg = trig(daily_totals(src.where(~late | F.col("created_at").isNull() | F.col("placed_at").isNull()))
               .writeStream.outputMode("update")
               .option("checkpointLocation", f"{checkpoint_root}/daily")
               .foreachBatch(commits.batch_writer(f"{out_root}/daily")))
    return [side.start(f"{out_root}/late"), agg.start()]


def results(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest value of every (day, channel) written so far."""
    written = commits.read_committed(spark, f"{out_root}/daily")
    if written is None:
        return spark.createDataFrame([], "day date, channel string, orders bigint, revenue decimal(38,2)")
    latest = Window.partitionBy("day", "channel").orderBy(F.col("batch_id").desc())
    return (written.withColumn("k", F.row_number().over(latest)).where("k = 1")
                   .select("day", "channel", "orders", "revenue"))


def late_orders(spark: SparkSession, out_root: str, schema) -> DataFrame:
    """The side table of orders that arrived too late."""
    return spark.read.schema(schema).parquet(f"{out_root}/late")
