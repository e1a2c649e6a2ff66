"""A folder of raw CSV exports held as a table of text lines.

The export folder arrives as rows ``(file_name, line_no, line)``: ordering a
file's rows by ``line_no`` gives file order, and the file's first line is its
header.  Only names ending in ``.csv`` (case-sensitive, no sub-folders) are
CSV files; the table name is the name without ``.csv``, lower-cased.

Lines are parsed in parallel with :func:`quayside.functions.text.csv_cells`.
Cells are exploded with the ``_outer`` generators and filtered explicitly:
the plain generators make Spark infer not-null filters on the parsed array
and push them (with the whole parse) below joins, parsing every line again.
Headers are one row per file, found with an aggregate rather than a window
over the file, so a very large file never lands in one task; the header table
is broadcast back onto the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.text import blank_to_null, csv_cells, trim_all


def is_csv_name(name: Column) -> Column:
    """True for plain ``*.csv`` file names (case-sensitive, no folders)."""
    return name.endswith(".csv") & ~name.contains("/")


def table_name_of(name: Column) -> Column:
    """Table name of a CSV file: the name without ``.csv``, lower-cased."""
    return F.lower(F.regexp_replace(name, r"\.csv$", ""))


def csv_only(lines: DataFrame) -> DataFrame:
    """The lines of CSV files only."""
    return lines.where(is_csv_name(F.col("file_name")))


def _cells(lines: DataFrame) -> Column:
    """Parsed cells of a line table, or the ``cells`` it already carries."""
    return F.col("cells") if "cells" in lines.columns else csv_cells(F.col("line"))


def parsed(lines: DataFrame) -> DataFrame:
    """CSV lines with their cells parsed: ``file_name, line_no, cells``."""
    return csv_only(lines).select("file_name", "line_no", _cells(lines).alias("cells"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per CSV file: ``file_name, table_name, header_no, header`` (the
    header's cells, names trimmed), ``column_count`` and ``data_rows`` (lines
    after the header; line numbers are unique within a file).  Works on raw
    or :func:`parsed` lines.  One aggregate finds them, so each task passes on
    a single line per file."""
    csv = csv_only(lines)
    text = "cells" if "cells" in lines.columns else "line"
    first = csv.groupBy("file_name").agg(F.min("line_no").alias("header_no"), F.count("*").alias("line_count"),
                                         F.min_by(text, "line_no").alias(text))
    return (first.withColumn("header", F.transform(_cells(first), trim_all))
            .select("file_name", table_name_of(F.col("file_name")).alias("table_name"), "header_no",
                    "header", F.size("header").cast("int").alias("column_count"),
                    (F.col("line_count") - F.lit(1)).alias("data_rows")))


def data_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines of CSV files with their parsed cells and file header:
    ``file_name, table_name, line_no, cells, header, column_count``."""
    heads = headers(lines) if heads is None else heads
    csv = csv_only(lines)
    return (csv.join(F.broadcast(heads), "file_name")
               .where(F.col("line_no") > F.col("header_no"))
               .select("file_name", "table_name", "line_no", _cells(csv).alias("cells"),
                       "header", "column_count"))


def header_columns(heads: DataFrame) -> DataFrame:
    """``file_name, table_name, position (1-based), column_name`` per header cell."""
    cols = heads.select("file_name", "table_name", F.posexplode_outer("header").alias("pos0", "column_name"))
    return cols.where(F.col("pos0").isNotNull()).select(
        "file_name", "table_name", (F.col("pos0") + 1).cast("int").alias("position"), "column_name")


def data_cells(data: DataFrame, normalize: bool = True) -> DataFrame:
    """One row per data cell that has a header cell at its position:
    ``file_name, table_name, line_no, position, value``.  With ``normalize``
    the value is trimmed and blank cells are null."""
    cells = data.select("file_name", "table_name", "line_no", "column_count",
                        F.posexplode_outer("cells").alias("pos0", "raw"))
    value = blank_to_null(F.col("raw")) if normalize else F.col("raw")
    return (cells.where(F.col("pos0") < F.col("column_count"))
                 .select("file_name", "table_name", "line_no",
                         (F.col("pos0") + 1).cast("int").alias("position"), value.alias("value")))


def header_of(lines: DataFrame, file_name: str) -> list[str]:
    """The trimmed header names of one file (schema-sized, read on the driver)."""
    rows = headers(lines.where(F.col("file_name") == F.lit(file_name))).select("header").collect()
    if not rows:
        raise ValueError(f"no CSV file named {file_name!r}")
    return list(rows[0]["header"])


def file_rows(lines: DataFrame, file_name: str, normalize: bool) -> DataFrame:
    """One file as ``line_no`` plus one string column per header cell.

    Raw cells keep their white space and an empty cell is an empty string;
    with ``normalize`` cells are trimmed and blanks become null.  A line
    shorter than the header gives nulls for its missing cells.
    """
    names = header_of(lines, file_name)
    data = data_lines(lines.where(F.col("file_name") == F.lit(file_name)))
    cols = []
    for i, name in enumerate(names):
        cell = F.try_element_at(F.col("cells"), F.lit(i + 1))
        cols.append((blank_to_null(cell) if normalize else cell).alias(name))
    return data.select(F.col("line_no").cast("bigint"), *cols)
