"""Named tables in the session catalog: replace and append by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Write ``df`` as table ``name``, discarding the old rows and schema.

    Reloading the same data any number of times leaves the same table.
    """
    df.write.mode("overwrite").option("overwriteSchema", "true").format(fmt).saveAsTable(name)


def append_by_name(spark: SparkSession, df: DataFrame, name: str) -> int:
    """Append ``df`` to table ``name`` matching columns by name.

    Table columns missing from ``df`` are filled with nulls of the column's
    type; a column of ``df`` unknown to the table is an error.  Empty input
    is skipped.  Returns 1 when rows were appended and 0 when skipped.
    """
    target = spark.table(name)
    unknown = set(df.columns) - set(target.columns)
    if unknown:
        raise ValueError(f"columns not in table {name}: {sorted(unknown)}")
    if df.isEmpty():
        return 0
    aligned = df.select(*[
        (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
    aligned.write.insertInto(name)
    return 1
