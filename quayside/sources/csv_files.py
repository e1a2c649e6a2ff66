"""Raw CSV files on disk (or any Hadoop file system).

``read_raw`` uses Spark's splittable CSV reader: every cell is text, the
header names are trimmed, doubled quotes inside quoted cells are one quote,
and nothing is inferred.  ``to_lines`` turns a folder into the line-table
shape ``(file_name, line_no, line)`` used by the loader, numbering lines
within each file.  Type inference and casting then follow the same rules as
for any export (see :mod:`quayside.plans.ingest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def list_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, file_name, table_name)`` for each ``*.csv`` entry of ``folder``
    (no recursion); the table name is the lower-cased stem."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
                  .option("recursiveFileLookup", "false").load(folder).select("path"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select("path", name.alias("file_name"),
                        F.lower(F.regexp_replace(name, r"\.csv$", "")).alias("table_name"))


def read_raw(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """One CSV file (or a folder of files sharing a header) as text columns.

    ``multiline`` allows line breaks inside quoted cells, at the cost of
    reading each file in one task.
    """
    df = (spark.read.option("header", "true").option("inferSchema", "false")
               .option("escape", '"').option("multiLine", str(multiline).lower())
               .option("mode", "PERMISSIVE").csv(path))
    return df.toDF(*[c.strip() for c in df.columns])


def text_columns() -> list:
    """Columns of a text scan needed to number its lines: file name, split
    start, line text."""
    return [F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")]


def number_lines(text: DataFrame) -> DataFrame:
    """Number the lines of ``(file_name, block, line)`` rows within each file.

    Must be applied directly over the scan: the running id assigned here
    follows the read order within each split, and each split's count gives
    the next split's first line number.
    """
    seq = text.withColumn("seq", F.monotonically_increasing_id())
    order = Window.partitionBy("file_name", "block").orderBy("seq")
    per_block = seq.withColumn("k", F.row_number().over(order))
    sizes = per_block.groupBy("file_name", "block").agg(F.max("k").alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (per_block.join(F.broadcast(offsets), ["file_name", "block"])
                     .select("file_name", (F.col("offset") + F.col("k")).cast("bigint").alias("line_no"), "line"))


def to_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of ``folder`` as ``(file_name, line_no, line)``.

    Lines keep file order: each line's number is its position within its
    file, derived from the file split it came from and its offset there, so
    large files are read in parallel.
    """
    text = (spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "false")
                 .text(folder).select(*text_columns()))
    return number_lines(text)
