"""Exactly-once micro-batch output for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure when its commit
was not recorded.  The writer here makes such a replay harmless without
deleting anything: each batch is written to a fresh folder, then a marker
named by the batch id is created; a batch whose marker exists is skipped,
and a folder without a marker (an interrupted attempt) is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

_MARKER_SCHEMA = "batch_id bigint, part string, folder string"


def _marker(root: str, batch_id: int, part: str) -> str:
    return f"{root.rstrip('/')}/_commits/{batch_id:020d}-{part}"


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).json(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    return _read(spark, _MARKER_SCHEMA, f"{root.rstrip('/')}/_commits/*")


def is_committed(spark: SparkSession, root: str, batch_id: int, part: str = "0") -> bool:
    marker = _read(spark, _MARKER_SCHEMA, _marker(root, batch_id, part))
    return marker is not None and not marker.isEmpty()


def running_query(spark: SparkSession) -> str:
    """The id of the streaming query that runs this batch; empty outside of one.
    A query keeps its id as long as its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def _claim(spark: SparkSession, root: str, query: str) -> None:
    """Make ``query`` the one that writes below ``root``, or fail if another does.

    Another query, such as one with a new checkpoint, numbers its batches anew;
    they would be taken for ones that are committed."""
    path = f"{root.rstrip('/')}/_query"
    owner = _read(spark, "query string", path)
    first = None if owner is None else owner.first()
    if first is None:
        spark.createDataFrame([(query,)], "query string").coalesce(1).write.mode("errorifexists").json(path)
    elif first["query"] != query:
        raise ValueError(f"{root} holds batches of another streaming query ({first['query']}); "
                         "resume it from its checkpoint or write to a new folder")


def write_batch(df: DataFrame, batch_id: int, root: str, part: str = "0", query: str | None = None) -> bool:
    """Write one micro-batch (or one named part of it) below ``root`` exactly
    once; returns False when it was already committed."""
    spark = df.sparkSession
    _claim(spark, root, running_query(spark) if query is None else query)
    if is_committed(spark, root, batch_id, part):
        return False
    folder = f"{root.rstrip('/')}/batches/{batch_id:020d}-{part}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    marker = spark.createDataFrame([(batch_id, part, folder)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(_marker(root, batch_id, part))
    return True


def batch_writer(root: str):
    """A ``foreachBatch`` function that commits every batch below ``root``."""
    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, root)
    return run


def read_committed(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All committed batches with their ``batch_id``; None when nothing is committed.

    One scan reads every batch folder; rows are kept only when their folder
    is named by a commit marker, so interrupted attempts never show up.
    """
    markers = _committed(spark, root)
    if markers is None or markers.isEmpty():
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    data = reader.parquet(f"{root.rstrip('/')}/batches/*")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/batches/([^/]+)/[^/]*$", 1)
    named = markers.select("batch_id", F.regexp_extract("folder", r"([^/]+)/?$", 1).alias("_folder"))
    return (data.withColumn("_folder", folder)
                .join(F.broadcast(named), "_folder")
                .drop("_folder"))
