"""References between the tables that point to nothing.

The exported tables come without foreign keys.  This report checks every
reference: how many rows have none, how many point to a row that doesn't exist,
and how many different values do.  The values themselves go to a side table for
whoever has to repair them.

Values are counted per reference before they meet the parent table, so a value that
very many rows share is one row by then, and all references are checked in one join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.plans.ingest import load_file
from quayside.session import fresh_folder
from quayside.sources.tables import RetailTables


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str  # its id


REFERENCES = (
    Reference("order_items", "order_id", "shop_orders"),
    Reference("order_items", "product_variant_id", "product_variants"),
    Reference("product_variants", "product_id", "products"),
    Reference("products", "category_id", "categories"),
    Reference("products", "brand_id", "brands"),
    Reference("categories", "parent_category_id", "categories"),
    Reference("shop_orders", "customer_id", "customers"),
    Reference("shop_orders", "salesperson_id", "employees"),
    Reference("shop_orders", "location_id", "locations"),
    Reference("fiscal_invoices", "order_id", "shop_orders"),
    Reference("stock_movements", "product_variant_id", "product_variants"),
)
#: Tables that come as CSV files of the export folder.
CSV_TABLES = ("brands", "employees", "locations", "fiscal_invoices", "stock_movements")


def orphan_values(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """``(child_table, child_column, parent_table, value, rows)`` of every value that no parent id equals.

    Values are compared as text, since a CSV table's ids may be text.
    """
    used = [tables[r.child].select(F.lit(r.child).alias("child_table"), F.lit(r.column).alias("child_column"), F.lit(r.parent).alias("parent_table"),
                                   F.col(r.column).cast("string").alias("value")) for r in references]
    counted = (reduce(DataFrame.union, used).where("value is not null")
               .groupBy("child_table", "child_column", "parent_table", "value").agg(F.count("*").alias("rows")))
    ids = [tables[parent].select(F.lit(parent).alias("parent_table"), F.col("id").cast("string").alias("value"))
           for parent in sorted({r.parent for r in references})]
    return counted.join(reduce(DataFrame.union, ids), ["parent_table", "value"], "left_anti").select(
        "child_table", "child_column", "parent_table", "value", "rows")


def reference_report(tables: dict[str, DataFrame], orphans: DataFrame, references=REFERENCES) -> DataFrame:
    """One row per reference: rows of the child, nulls, and the rows and values among ``orphans``.

    A reference without rows or without orphans has zeros.
    """
    totals = []
    for child in sorted({r.child for r in references}):
        own = [r for r in references if r.child == child]
        counts = tables[child].agg(F.count("*").alias("child_rows"), *(F.count(r.column).alias(f"known_{r.column}") for r in own))
        totals.append(counts.select(F.inline(F.array(*(F.struct(
            F.lit(r.child).alias("child_table"), F.lit(r.column).alias("child_column"), F.lit(r.parent).alias("parent_table"),
            F.col("child_rows"), (F.col("child_rows") - F.col(f"known_{r.column}")).alias("nulls")) for r in own)))))
    found = orphans.groupBy("child_table", "child_column").agg(F.sum("rows").alias("orphan_rows"), F.count("*").alias("orphan_values"))
    return reduce(DataFrame.union, totals).join(found, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table", "child_rows", "nulls",
        *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("orphan_rows", "orphan_values")))


# -- entry points ------------------------------------------------------------

def referential_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orphan values as a table beside the other job output, and return the report."""
    t = RetailTables(spark, folder)
    names = {name for r in REFERENCES for name in (r.child, r.parent)}
    tables = {name: load_file(t.csv_lines, f"{name}.csv") if name in CSV_TABLES else t.table(name) for name in names}
    side = fresh_folder(spark, "orphan-values")
    orphan_values(tables).write.parquet(side)
    return reference_report(tables, spark.read.parquet(side))
