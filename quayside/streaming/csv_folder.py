"""Append newly arriving CSV exports to their typed tables.

Exports arrive in an inbox folder either as ``.csv`` files (:func:`start_files`)
or as line tables ``(file_name, line_no, line)`` in Parquet, the shape the
batch loader reads (:func:`start`); each arrival holds whole files.  Every micro-batch is split by file; a file whose table already
exists is cast to that table's column types (failing on values that do not
convert), and a new table takes the types inferred from its first file.
Each file's rows are committed exactly once under its table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans import ingest
from quayside.sources import csv_files
from quayside.sources import csv_lines as CL
from quayside.streaming import commits

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A table appended so far, or None when it has no rows yet."""
    got = commits.read_committed(spark, f"{target.rstrip('/')}/{name}")
    return None if got is None else got.drop("batch_id")


def append_files(lines: DataFrame, batch_id: int, target: str) -> list[str]:
    """Append every CSV file of a batch of lines; returns the tables touched."""
    spark = lines.sparkSession
    heads = CL.headers(lines).select("file_name", "table_name", "header").collect()
    touched = []
    for h in sorted(heads, key=lambda r: r.file_name):
        one = lines.where(F.col("file_name") == F.lit(h.file_name))
        existing = table(spark, target, h.table_name)
        if existing is not None:
            types = {f.name: f.dataType.simpleString() for f in existing.schema.fields}
            unknown = [c for c in h.header if c not in types]
            if unknown:
                raise ValueError(f"{h.file_name}: columns not in table {h.table_name}: {unknown}")
        else:
            types = ingest.schema_of(one, h.file_name)
        data = CL.data_lines(one)
        typed = data.select(*ingest.typed_select(data, list(h.header), types, h.file_name))
        if existing is not None:
            typed = typed.select(*[F.col(f"`{c}`") for c in existing.columns if c in h.header])
        commits.write_batch(typed, batch_id, f"{target.rstrip('/')}/{h.table_name}", h.file_name)
        touched.append(h.table_name)
    return touched


def start(spark: SparkSession, inbox: str, target: str, checkpoint: str, available_now: bool = False,
          interval: str = "30 seconds", files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch ``inbox`` and append each arriving export to its table below ``target``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    src = reader.parquet(inbox)
    writer = (src.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda df, batch_id: append_files(df, batch_id, target)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_files(spark: SparkSession, inbox: str, target: str, checkpoint: str, available_now: bool = False,
                interval: str = "30 seconds", files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch ``inbox`` for ``.csv`` files and append each to its table below ``target``.

    Each micro-batch's lines are numbered per file from the split they were
    read from (see :func:`quayside.sources.csv_files.number_lines`), so the
    header is found without reading a file whole.
    """
    reader = spark.readStream.option("pathGlobFilter", "*.csv")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    src = reader.text(inbox).select(*csv_files.text_columns())

    def run(df: DataFrame, batch_id: int) -> None:
        append_files(csv_files.number_lines(df), batch_id, target)

    writer = src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
