"""Order lines joined with their order, variant and product.

Three of the analyses start from the same four-table inner chain at line
grain.  The chain joins the large line table with the two catalog tables
first (product variants and products have a fixed size, so Spark's
size-checked broadcast threshold turns those joins into map-side lookups and
the hot variant carrying a tenth of all lines causes no skew), then with the
orders on ``order_id``, a key of about four lines each.  Unmatched lines drop
out; repeated line rows are kept, each counting once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SALES_LINE_COLUMNS = ("line_id", "order_id", "customer_id", "placed_at", "channel", "total",
                      "product_variant_id", "product_id", "product_name", "category_id", "quantity")


def sales_lines(orders: DataFrame, items: DataFrame, variants: DataFrame,
                products: DataFrame) -> DataFrame:
    """Line-grain join of order lines with order, variant and product."""
    lines = items.select(F.col("id").alias("line_id"), "order_id", "product_variant_id", "quantity")
    var = variants.select(F.col("id").alias("product_variant_id"), "product_id")
    prod = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                           "category_id")
    head = orders.select(F.col("id").alias("order_id"), "customer_id", "placed_at", "channel", "total")
    return (lines.join(var, "product_variant_id")
                 .join(prod, "product_id")
                 .join(head, "order_id")
                 .select(*SALES_LINE_COLUMNS))


def sales_lines_of(tables) -> DataFrame:
    """:func:`sales_lines` over a :class:`~quayside.sources.tables.RetailTables`."""
    return sales_lines(tables.orders, tables.items, tables.variants, tables.products)


def with_category_names(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner-join lines with the category catalog, adding ``category_name``."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return lines.join(cats, "category_id")


def equals(column: str, value) -> Column:
    """Exact match: case, white space and accents matter; null never matches."""
    return F.col(column) == F.lit(value)


def channel_orders(orders: DataFrame, channel: str = "pos") -> DataFrame:
    """Orders of one sales channel, matched exactly."""
    return orders.where(equals("channel", channel))


def without_names(df: DataFrame, column: str, excluded) -> DataFrame:
    """Drop rows whose ``column`` is null or exactly one of ``excluded``."""
    excluded = list(excluded)
    cond = F.col(column).isNotNull()
    if excluded:
        cond = cond & ~F.col(column).isin(excluded)
    return df.where(cond)


def placed_between(df: DataFrame, start: str, end: str, column: str = "placed_at") -> DataFrame:
    """Rows whose date of ``column`` lies in ``[start, end]``, both ends included.

    The test is written on the timestamp itself (``>= start`` and ``< end + 1
    day``) so that Parquet row-group statistics can skip data.
    """
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp_ntz")
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))
