"""Order snapshot maintenance, category rollups and approximate counts.

* The order change feed is merged into the snapshot (newest version wins,
  ties to the feed, exact repeats once) and written as a new table version.
* Exact repeated order lines are removed.
* Units are rolled up the category tree to every ancestor.
* Distinct buyers per category are estimated with HyperLogLog sketches
  (relative error about 1%), which keep small counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.operators.changes import exact_distinct, latest_versions
from quayside.operators.hierarchy import rollup
from quayside.operators.sales import sales_lines_of
from quayside.session import fresh_folder
from quayside.sources.tables import RetailTables


def merge_order_feed(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """The order table after applying the change feed."""
    return latest_versions(snapshot, feed, "id", "updated_at")


def write_order_table(merged: DataFrame, path: str) -> DataFrame:
    """Write the merged order table as a new version folder and read it back."""
    merged.write.mode("errorifexists").parquet(path)
    return merged.sparkSession.read.parquet(path)


def category_tree_units(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Own and subtree units for every category, with root and depth."""
    own = (lines.where(F.col("category_id").isNotNull())
                .groupBy("category_id").agg(F.sum("quantity").alias("units"))
                .withColumnRenamed("category_id", "id"))
    tree = rollup(categories.select("id", F.col("parent_category_id").alias("parent_id")), own,
                  "id", "parent_id", "units")
    return tree.select(F.col("id").cast("int").alias("category_id"), F.col("root_id").cast("int"),
                       F.col("depth").cast("int"), F.col("own").cast("bigint").alias("own_units"),
                       F.col("tree").cast("bigint").alias("tree_units"))


def tree_share(tree: DataFrame) -> DataFrame:
    """Each category's subtree units as a share of its root's subtree units."""
    roots = tree.select(F.col("category_id").alias("root_id"), F.col("tree_units").alias("root_units"))
    return (tree.join(roots, "root_id")
                .select("category_id", "root_id", "tree_units", "root_units",
                        F.try_divide(F.col("tree_units").cast("double"),
                                     F.col("root_units").cast("double")).alias("share")))


def approx_buyers(lines: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct customers per category, from one sketch per category.

    Sketches keep small sets exactly and estimate large ones with a relative
    error of about 1% at the default size.
    """
    sel = lines.where(F.col("category_id").isNotNull() & F.col("customer_id").isNotNull())
    return sel.groupBy(F.col("category_id").cast("int").alias("category_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_size)).cast("bigint").alias("buyers"))


# -- entry points ------------------------------------------------------------

def order_items_exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return exact_distinct(RetailTables(spark, folder).items)


def order_snapshot_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    merged = merge_order_feed(t.orders, t.revisions)
    return write_order_table(merged, fresh_folder(spark, "orders-merged"))


def category_tree_units_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return category_tree_units(sales_lines_of(t), t.categories)


def category_tree_share_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return tree_share(category_tree_units(sales_lines_of(t), t.categories))


def approx_distinct_buyers_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_buyers(sales_lines_of(RetailTables(spark, folder)))
