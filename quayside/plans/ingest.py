"""Loading a folder of raw CSV exports into typed tables.

The steps a data team runs on an export folder, each as a Spark job over the
whole folder:

* scan: list the CSV files with their table names, widths and row counts;
* profile: classify every cell by the type rules of
  :mod:`quayside.functions.cells` and count cells per column and type;
* infer: merge each column's cell types into one SQL type (and a Spark type
  with a decimal precision sized from the data), keeping header order;
* validate: find ragged lines and cells that would not convert;
* generate DDL: drop-and-create text for every table;
* load: trim cells, turn blanks into nulls, cast every column to its type and
  publish all tables together, or none of them when any line fails;
* reconcile: compare the data lines of every file with its loaded rows.

Inference is one aggregate over all cells of all files (``bit_or`` of type
bits, with map-side combining); only its schema-sized result is read on the
driver to build typed projections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.cells import (TIMESTAMP, cell_type, convert_or_fail, fraction_digits, integer_digits,
                                      merged_type, spark_type, try_convert, type_bit, with_number_parts)
from quayside.functions.text import blank_to_null
from quayside.plans.profiling import null_counts
from quayside.session import fresh_folder, shared_root
from quayside.sinks import staged
from quayside.sources import csv_lines as CL
from quayside.sources.tables import RetailTables

#: Folder of the loaded tables, below the shared root.
LOADED_TABLES = "loaded-tables"

#: Files used by the single-file reports.
RAW_SCAN_FILE = "stock_movements.csv"
NORMALIZE_FILE = "variant_attribute_values.csv"
SCHEMA_FILE = "fiscal_invoices.csv"
CAST_FILE = "employees.csv"
DATE_FILE, DATE_COLUMN = "stock_movements.csv", "occurred_at"
TYPED_SCAN_FILE = "Suppliers.csv"

#: Tokens read as missing by the exploratory typed scan (the default
#: missing-value markers of the pandas CSV reader).
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


# -- scan and profile -------------------------------------------------------

def folder_scan(lines: DataFrame) -> DataFrame:
    """One row per CSV file: name, table name, header width and data rows."""
    return CL.headers(lines).select("file_name", "table_name", "column_count",
                                    F.col("data_rows").cast("bigint"))


def typed_cells(lines: DataFrame, skip_ragged: bool = False, heads: DataFrame | None = None) -> DataFrame:
    """Normalized data cells with their cell type (null type for blanks)."""
    data = CL.data_lines(lines, heads)
    if skip_ragged:
        data = data.where(F.size("cells") == F.col("column_count"))
    parts = with_number_parts(CL.data_cells(data))
    return parts.withColumn("cell_type", cell_type(F.col("value"), F.col("num_int"), F.col("num_frac")))


def cell_type_profile(lines: DataFrame) -> DataFrame:
    """Cells per ``(table_name, column_name, cell_type)``; blanks are ``NULL``."""
    cells = typed_cells(lines)
    names = CL.header_columns(CL.headers(lines))
    return (cells.groupBy("file_name", "position", F.coalesce("cell_type", F.lit("NULL")).alias("cell_type"))
                 .agg(F.count("*").alias("cells"))
                 .join(F.broadcast(names), ["file_name", "position"])
                 .groupBy("table_name", "column_name", "cell_type")
                 .agg(F.sum("cells").cast("bigint").alias("cells")))


def column_stats(lines: DataFrame, skip_ragged: bool = False, heads: DataFrame | None = None) -> DataFrame:
    """Inferred types per file column, one row per distinct header name:
    ``file_name, table_name, position (first), column_name, sql_type, spark_type``.
    ``heads`` may pass in an already computed :func:`~quayside.sources.csv_lines.headers`."""
    heads = CL.headers(lines) if heads is None else heads
    cells = typed_cells(lines, skip_ragged, heads)
    per_pos = (cells.groupBy("file_name", "position")
                    .agg(F.bit_or(type_bit(F.col("cell_type"))).alias("bits"),
                         F.max(integer_digits(F.col("value"), F.col("num_int"))).alias("int_digits"),
                         F.max(fraction_digits(F.col("value"), F.col("num_frac"))).alias("frac_digits")))
    names = CL.header_columns(heads)
    merged = (names.join(per_pos, ["file_name", "position"], "left")
                   .groupBy("file_name", "table_name", "column_name")
                   .agg(F.min("position").alias("position"), F.bit_or("bits").alias("bits"),
                        F.max("int_digits").alias("int_digits"), F.max("frac_digits").alias("frac_digits")))
    sql = merged_type(F.col("bits"))
    return merged.select("file_name", "table_name", "position", "column_name", sql.alias("sql_type"),
                         spark_type(sql, F.col("int_digits"), F.col("frac_digits")).alias("spark_type"))


def column_types(lines: DataFrame) -> DataFrame:
    """``(table_name, column_name, sql_type)`` for every CSV column."""
    return column_stats(lines).select("table_name", "column_name", "sql_type")


def infer_schema(lines: DataFrame, file_name: str) -> DataFrame:
    """Typed schema of one file in header order."""
    one = lines.where(F.col("file_name") == F.lit(file_name))
    return column_stats(one).select(F.col("position").cast("int"), "column_name", "sql_type", "spark_type")


def schema_of(lines: DataFrame, file_name: str, skip_ragged: bool = False) -> dict[str, str]:
    """Column name to Spark type of one file (schema-sized, read on the driver)."""
    one = lines.where(F.col("file_name") == F.lit(file_name))
    return {r.column_name: r.spark_type
            for r in column_stats(one, skip_ragged).select("column_name", "spark_type").collect()}


# -- DDL --------------------------------------------------------------------

def schema_ddl(lines: DataFrame) -> DataFrame:
    """Drop-and-create DDL text per table, columns in header order."""
    stats = column_stats(lines)
    defs = stats.select("file_name", "table_name", "position",
                        F.concat(F.lit('    "'), F.col("column_name"), F.lit('" '), F.col("sql_type")).alias("d"))
    grouped = defs.groupBy("file_name", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "d"))).alias("defs"))
    t = F.col("table_name")
    ddl = F.concat(F.lit('DROP TABLE IF EXISTS "'), t, F.lit('" CASCADE;\nCREATE TABLE "'), t, F.lit('" (\n'),
                   F.array_join(F.transform("defs", lambda x: x["d"]), ",\n"), F.lit("\n);\n"))
    return grouped.select("file_name", "table_name", ddl.alias("ddl"))


def write_ddl_file(spark: SparkSession, ddl: DataFrame, path: str) -> str:
    """Write all DDL texts, in file-name order and separated by blank lines,
    as one text file in folder ``path``; returns the text."""
    texts = [r.ddl for r in ddl.orderBy("file_name").select("ddl").collect()]
    text = "\n".join(texts)
    body = text[:-1] if text.endswith("\n") else text
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return text


# -- normalize, cast, validate ----------------------------------------------

def normalized_file(lines: DataFrame, file_name: str) -> DataFrame:
    """One file, cells trimmed of all white space and blanks turned into null."""
    return CL.file_rows(lines, file_name, normalize=True)


def raw_file(lines: DataFrame, file_name: str) -> DataFrame:
    """One file as parsed text, white space and empty strings kept."""
    return CL.file_rows(lines, file_name, normalize=False)


def typed_select(data: DataFrame, names: list[str], types: dict[str, str], file_name: str) -> list:
    """Typed columns for parsed data lines: each cell trimmed, blank to null
    and converted to its column's type; a ragged line or a value that does
    not convert raises, naming the file, line and column."""
    width = len(names)
    where = F.concat(F.lit(f"{file_name} line "), F.col("line_no").cast("string"))
    out = []
    for i, name in enumerate(names):
        v = blank_to_null(F.try_element_at(F.col("cells"), F.lit(i + 1)))
        c = convert_or_fail(v, types[name], F.concat(where, F.lit(f" column {name}")))
        if i == 0:
            ragged = F.concat(F.lit("ragged line: "), where, F.lit(" has "), F.size("cells").cast("string"),
                              F.lit(f" cells, header has {width}"))
            c = F.when(F.size("cells") != F.lit(width), F.raise_error(ragged)).otherwise(c)
        out.append(c.alias(name))
    return out


def cast_file(lines: DataFrame, file_name: str) -> DataFrame:
    """One file converted to its inferred column types.

    Integers lose leading zeros, bare dates become midnight, text is kept and
    nulls stay null; a ragged line or a value that does not convert fails
    the job.
    """
    names = CL.header_of(lines, file_name)
    types = schema_of(lines, file_name)
    data = CL.data_lines(lines.where(F.col("file_name") == F.lit(file_name)))
    return data.select(*typed_select(data, names, types, file_name))


def load_file(lines: DataFrame, file_name: str) -> DataFrame:
    """One file as the typed table that a folder load makes of it, stored for this run.

    Storing it checks every cell once.  Filters and joins of a later query could
    otherwise convert lines that they leave out, and fail on them.
    """
    target = fresh_folder(lines.sparkSession, "csv-file")
    cast_file(lines, file_name).write.parquet(target)
    return lines.sparkSession.read.parquet(target)


def parse_dates(lines: DataFrame, file_name: str = DATE_FILE, column: str = DATE_COLUMN) -> DataFrame:
    """A date-time text column as timestamps and dates; invalid text fails."""
    rows = normalized_file(lines, file_name)
    where = F.concat(F.lit(f"{file_name} line "), F.col("line_no").cast("string"))
    text = F.col(f"`{column}`")
    partial = text.isNotNull() & (cell_type(text) != F.lit(TIMESTAMP))  # a cast would accept a year alone
    ts = F.when(partial, F.raise_error(F.concat(where, F.lit(": not a date: "), text)).cast("timestamp_ntz")).otherwise(
        convert_or_fail(text, "timestamp_ntz", where))
    return rows.select("line_no", ts.alias("occurred_ts")).withColumn("occurred_day", F.to_date("occurred_ts"))


def _cell_checks(lines: DataFrame) -> DataFrame:
    """Data lines with ragged flag and, per non-ragged line, its bad cells."""
    stats = column_stats(lines, skip_ragged=True)
    names = CL.header_columns(CL.headers(lines)).join(
        F.broadcast(stats.select("file_name", "column_name", "spark_type")), ["file_name", "column_name"])
    data = CL.data_lines(lines).withColumn("ragged", F.size("cells") != F.col("column_count"))
    cells = CL.data_cells(data.where(~F.col("ragged")))
    t = F.col("spark_type")
    ok = (F.when(t == "string", F.lit(True))
           .when(t == "int", try_convert(F.col("value"), "int").isNotNull())
           .when(t == "bigint", try_convert(F.col("value"), "bigint").isNotNull())
           .when(t == "timestamp_ntz", try_convert(F.col("value"), "timestamp_ntz").isNotNull())
           .otherwise(try_convert(F.col("value"), "double").isNotNull()))
    bad = (cells.join(F.broadcast(names), ["file_name", "table_name", "position"])
                .where(F.col("value").isNotNull() & ~ok)
                .select("file_name", "line_no", "column_name", "spark_type", "value"))
    return data, bad


def validate(lines: DataFrame) -> DataFrame:
    """Per CSV file: data rows, ragged rows, non-converting cells, loadable."""
    data, bad = _cell_checks(lines)
    per_file = data.groupBy("file_name").agg(F.count("*").alias("data_rows"),
                                             F.count_if("ragged").alias("ragged_rows"))
    bad_counts = bad.groupBy("file_name").agg(F.count("*").alias("bad_cells"))
    files = CL.headers(lines).select("file_name")
    out = (files.join(per_file, "file_name", "left").join(bad_counts, "file_name", "left")
                .select("file_name",
                        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                        F.coalesce("ragged_rows", F.lit(0)).cast("bigint").alias("ragged_rows"),
                        F.coalesce("bad_cells", F.lit(0)).cast("bigint").alias("bad_cells")))
    return out.withColumn("loadable", (F.col("ragged_rows") == 0) & (F.col("bad_cells") == 0))


def failing_lines(lines: DataFrame) -> DataFrame:
    """The lines that would fail a load: ``file_name, line_no, problem, detail``."""
    data, bad = _cell_checks(lines)
    ragged = data.where("ragged").select(
        "file_name", "line_no", F.lit("ragged").alias("problem"),
        F.format_string("%d cells, header has %d", F.size("cells"), F.col("column_count")).alias("detail"))
    cells = bad.select("file_name", "line_no", F.lit("bad_cell").alias("problem"),
                       F.format_string("column %s (%s): %s", "column_name", "spark_type", "value").alias("detail"))
    return ragged.unionByName(cells)


# -- load and reconcile -----------------------------------------------------

def load_folder(spark: SparkSession, lines: DataFrame, target: str, parallelism: int = 8) -> DataFrame:
    """Load every CSV file into a typed table below ``target``, all or nothing.

    The raw lines are parsed once into a staging table partitioned by file;
    headers, row counts and column types come from that table, and each
    table is then cast from its own partition and written into a fresh run
    folder, up to ``parallelism`` tables at a time as concurrent Spark jobs.
    The row counts are reconciled and only then is the run published.  Any
    ragged line, failed cast or count mismatch raises and publishes nothing.
    Returns ``(table_name, column_count, source_rows, loaded_rows)``.
    """
    from concurrent.futures import ThreadPoolExecutor

    run_id, run = staged.new_run(target)
    staging = f"{run}/staging"
    CL.parsed(lines).write.partitionBy("file_name").parquet(staging)
    parsed = spark.read.parquet(staging)
    heads = CL.headers(parsed).select("file_name", "table_name", "header_no", "header", "column_count",
                                      "data_rows").collect()
    for h in heads:
        if len(set(h.header)) != len(h.header):
            raise ValueError(f"{h.file_name}: repeated header names {list(h.header)}")
    heads_df = spark.createDataFrame(
        [tuple(h) for h in heads],
        "file_name string, table_name string, header_no bigint, header array<string>, column_count int, "
        "data_rows bigint")
    stats = column_stats(parsed, heads=heads_df).select("file_name", "column_name", "spark_type").collect()
    types: dict[str, dict[str, str]] = {}
    for r in stats:
        types.setdefault(r.file_name, {})[r.column_name] = r.spark_type

    def write_one(h) -> None:
        data = parsed.where((F.col("file_name") == F.lit(h.file_name))
                            & (F.col("line_no") > F.lit(h.header_no)))
        typed = data.select(*typed_select(data, list(h.header), types[h.file_name], h.file_name))
        typed.write.parquet(staged.table_path(run, h.table_name))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(heads)))) as pool:
        for f in [pool.submit(write_one, h) for h in heads]:
            f.result()
    loaded = [spark.read.parquet(staged.table_path(run, h.table_name))
                   .agg(F.count("*").alias("n")).select(F.lit(h.table_name).alias("t"), "n") for h in heads]
    loaded_rows = {r.t: r.n for r in reduce(DataFrame.unionByName, loaded).collect()} if loaded else {}
    report = [(h.table_name, int(h.column_count), int(h.data_rows), int(loaded_rows[h.table_name]))
              for h in heads]
    mismatched = [r for r in report if r[2] != r[3]]
    if mismatched:
        raise RuntimeError(f"row counts do not reconcile, nothing published: {mismatched}")
    staged.publish(spark, target, run_id, run)
    return spark.createDataFrame(report, "table_name string, column_count int, source_rows bigint, loaded_rows bigint")


def loaded_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the latest published load below ``target``."""
    run = staged.latest_run(spark, target)
    if run is None:
        return {}
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
                   .load(f"{run}/tables").select("path")
    names = sorted({p.path.split("/tables/", 1)[1].split("/", 1)[0] for p in listing.collect()})
    return {n: spark.read.parquet(staged.table_path(run, n)) for n in names}


def reconcile(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Data lines per CSV file against rows per loaded table, every table
    name on either side; ``matches`` only when both exist and agree."""
    spark = lines.sparkSession
    source = folder_scan(lines).select("table_name", F.col("data_rows").alias("source_rows"))
    if tables:
        loaded = reduce(DataFrame.unionByName, [
            df.agg(F.count("*").cast("bigint").alias("loaded_rows")).select(F.lit(n).alias("table_name"), "loaded_rows")
            for n, df in tables.items()])
    else:
        loaded = spark.createDataFrame([], "table_name string, loaded_rows bigint")
    both = source.join(loaded, "table_name", "full")
    return both.select("table_name", "source_rows", "loaded_rows",
                       F.coalesce(F.col("source_rows") == F.col("loaded_rows"), F.lit(False)).alias("matches"))


def folder_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts per column of every loaded table, in one job."""
    parts = [null_counts(df).select(F.lit(n).alias("table_name"), "column_name", "position", "nulls")
             for n, df in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts)


# -- exploratory typed scan -------------------------------------------------

def typed_scan(lines: DataFrame, file_name: str = TYPED_SCAN_FILE) -> DataFrame:
    """Exploratory read: common missing-value tokens become null and each
    column takes the narrowest of bigint, double, boolean or string that all
    its values fit (cells are not trimmed, as in a quick look)."""
    raw = raw_file(lines, file_name)
    cols = [c for c in raw.columns if c != "line_no"]
    nulled = raw.select("line_no", *[F.when(~F.col(f"`{c}`").isin(list(MISSING_TOKENS)), F.col(f"`{c}`")).alias(c)
                                     for c in cols])
    checks = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        checks += [F.count_if(v.isNotNull() & v.try_cast("bigint").isNull()).alias(f"not_long_{i}"),
                   F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias(f"not_double_{i}"),
                   F.count_if(v.isNotNull() & ~F.lower(v).isin("true", "false")).alias(f"not_bool_{i}")]
    counts = nulled.agg(*checks).first() if cols else None
    out = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        if counts[f"not_long_{i}"] == 0:
            out.append(v.cast("bigint").alias(c))
        elif counts[f"not_double_{i}"] == 0:
            out.append(v.cast("double").alias(c))
        elif counts[f"not_bool_{i}"] == 0:
            out.append((F.lower(v) == F.lit("true")).alias(c))
        else:
            out.append(v.alias(c))
    return nulled.select("line_no", *out)


# -- entry points ------------------------------------------------------------

def _lines(spark, folder):
    return RetailTables(spark, folder).csv_lines


def csv_folder_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return folder_scan(_lines(spark, folder))


def csv_scan_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_file(_lines(spark, folder), RAW_SCAN_FILE)


def csv_scan_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_scan(_lines(spark, folder), TYPED_SCAN_FILE)


def normalize_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_file(_lines(spark, folder), NORMALIZE_FILE)


def cell_type_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_type_profile(_lines(spark, folder))


def column_type_promotion_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_types(_lines(spark, folder))


def infer_csv_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return infer_schema(_lines(spark, folder), SCHEMA_FILE)


def cast_to_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return cast_file(_lines(spark, folder), CAST_FILE)


def date_parse_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_dates(_lines(spark, folder), DATE_FILE, DATE_COLUMN)


def csv_load_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check every file and write the lines that would fail as a table beside the other job output."""
    lines = _lines(spark, folder)
    failing_lines(lines).write.parquet(fresh_folder(spark, "csv-failing-lines"))
    return validate(lines)


def schema_ddl_generation_job(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "schema-ddl")
    schema_ddl(_lines(spark, folder)).write.parquet(f"{target}/tables")  # used twice, inferred once
    ddl = spark.read.parquet(f"{target}/tables")
    write_ddl_file(spark, ddl, f"{target}/script")
    return ddl.select("table_name", "ddl")


def csv_folder_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load into one fixed place, where readers find the latest complete load."""
    return load_folder(spark, _lines(spark, folder), f"{shared_root(spark)}/{LOADED_TABLES}")


def load_row_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    target = fresh_folder(spark, "csv-load")
    load_folder(spark, lines, target)
    return reconcile(lines, loaded_tables(spark, target))


def folder_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    target = fresh_folder(spark, "csv-load")
    load_folder(spark, lines, target)
    return folder_null_counts(loaded_tables(spark, target))
