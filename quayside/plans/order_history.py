"""Every version of every order with the period in which it held.

With this table any report can be run again as of a past moment: keep the versions
with ``valid_from <= moment < valid_to``, where a null ``valid_to`` is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.session import shared_root
from quayside.sinks import staged
from quayside.sources.tables import RetailTables

#: Folder of the published history, below the shared root, and its table's name.
ORDER_HISTORY, VERSIONS = "order-history", "order_versions"


def order_versions(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per order and ``updated_at`` among both tables, numbered by time.

    Repeated rows are one version.  Where snapshot and feed have the same version, the
    feed's values win.  Orders are moved and sorted once for all three steps.
    """
    rows = snapshot.withColumn("fed", F.lit(False)).unionByName(feed.withColumn("fed", F.lit(True)))
    order = Window.partitionBy("id").orderBy("updated_at", F.col("fed").desc())
    first = rows.withColumn("before", F.lag("updated_at").over(order)).where(F.col("before").isNull() | (F.col("before") < F.col("updated_at")))
    until = F.lead("updated_at").over(order)
    return first.select(
        F.col("id").alias("order_id"), F.row_number().over(order).alias("version"), F.col("updated_at").alias("valid_from"), until.alias("valid_to"),
        until.isNull().alias("is_current"), "channel", "customer_id", "status", "subtotal", "discount_amount", "total", "placed_at")


def as_of(versions: DataFrame, moment) -> DataFrame:
    """The orders as they stood at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# -- entry points ------------------------------------------------------------

def order_history_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the history; with the same feed it comes out the same."""
    t = RetailTables(spark, folder)
    return staged.publish_table(spark, f"{shared_root(spark)}/{ORDER_HISTORY}", VERSIONS, order_versions(t.orders, t.revisions))
