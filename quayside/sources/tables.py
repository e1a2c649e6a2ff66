"""The retail tables, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` entry below the folder.  Reads are lazy:
nothing is scanned until a job runs, and Catalyst prunes every scan to the
columns and rows a plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Table names as stored in the export folder.
ORDERS = "shop_orders"
ORDER_REVISIONS = "order_revisions"
ORDER_ITEMS = "order_items"
VARIANTS = "product_variants"
PRODUCTS = "products"
CATEGORIES = "categories"
CUSTOMERS = "customers"
CSV_LINES = "csv_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the export folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RetailTables:
    """Lazy handles on the tables of one export folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def revisions(self) -> DataFrame:
        return self.table(ORDER_REVISIONS)

    @property
    def items(self) -> DataFrame:
        return self.table(ORDER_ITEMS)

    @property
    def variants(self) -> DataFrame:
        return self.table(VARIANTS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORIES)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def csv_lines(self) -> DataFrame:
        """The raw export lines."""
        return self.table(CSV_LINES)
