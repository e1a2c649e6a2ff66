"""A versioned table bucketed by key range, upserted in place batch by batch.

Rows live in partitions named by the write that made them and by bucket
(``key div bucket_width``); a version is a manifest naming the write that holds
each bucket.  An upsert joins the manifest with the buckets its rows touch,
merges those buckets with the new rows and commits a new manifest; untouched
buckets are shared with the previous version.  Order ids grow with time and a
change feed mostly revises recent orders, so a batch rewrites a few recent
buckets, not the table.

An upsert always merges and commits the next version.  With a merge that keeps
the newest row, a replayed batch changes nothing, whatever numbers a stream
gives its batches.  Nothing is overwritten or deleted; readers always see a
complete version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

#: One row per bucket, and one with row_schema that holds what the whole table keeps.
_MANIFEST = "bucket bigint, written string, bucket_width bigint, row_schema string"


def _manifest_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_versions/{version:020d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        paths = spark.read.schema(_MANIFEST).json(f"{root.rstrip('/')}/_versions/*").select("_metadata.file_path")
        newest = paths.agg(F.max(F.regexp_extract("file_path", r"/_versions/([0-9]+)/", 1))).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if newest is None else int(newest)


def _manifest(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema(_MANIFEST).json(_manifest_path(root, version))


def _table(manifest: DataFrame):
    return manifest.where(F.col("row_schema").isNotNull()).first()


def _with_table(manifest: DataFrame, buckets: DataFrame) -> DataFrame:
    """The manifest's rows for some buckets and for the table."""
    return manifest.join(buckets, "bucket", "left_semi").union(manifest.where(F.col("row_schema").isNotNull()))


def _bucket(key: str, bucket_width: int) -> Column:
    return F.floor(F.col(key) / F.lit(bucket_width)).cast("bigint")


def _write(df: DataFrame, root: str, key: str, bucket_width: int, version: int) -> str:
    written = f"v{version}-{uuid.uuid4().hex[:8]}"
    (df.withColumn("bucket", _bucket(key, bucket_width))
       .repartition("bucket").write.partitionBy("bucket").parquet(f"{root.rstrip('/')}/data/written={written}"))
    return written


def _commit(root: str, version: int, entries: DataFrame) -> None:
    entries.coalesce(1).write.mode("errorifexists").json(_manifest_path(root, version))


def _rows(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """The rows of a manifest's buckets; Spark prunes the other partitions."""
    fields = StructType.fromJson(json.loads(_table(manifest).row_schema))
    return (spark.read.schema(fields.add("written", "string").add("bucket", "long")).parquet(f"{root.rstrip('/')}/data")
            .join(manifest.select("written", "bucket"), ["written", "bucket"], "left_semi").drop("written", "bucket"))


def create(spark: SparkSession, df: DataFrame, root: str, key: str = "id", bucket_width: int = 100_000) -> int:
    """Write ``df`` as version 0 of a new table below ``root``, which keeps the bucket width."""
    written = _write(df, root, key, bucket_width, 0)
    table = spark.createDataFrame([(None, None, bucket_width, df.schema.json())], _MANIFEST)
    _commit(root, 0, table.unionByName(df.select(_bucket(key, bucket_width).alias("bucket")).distinct()
                                       .withColumn("written", F.lit(written)), allowMissingColumns=True))
    return 0


def read(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table at ``version`` (default: the latest committed one)."""
    version = latest_version(spark, root) if version is None else version
    if version is None:
        raise ValueError(f"no table below {root}")
    return _rows(spark, root, _manifest(spark, root, version))


def upsert(batch: DataFrame, root: str, merge, key: str = "id") -> int:
    """Merge ``batch`` into the table and return the new version.

    ``merge(current_rows, batch)`` returns the merged rows of the touched
    buckets.
    """
    spark = batch.sparkSession
    latest = latest_version(spark, root)
    if latest is None:
        raise ValueError(f"no table below {root}")
    manifest = _manifest(spark, root, latest)
    bucket_width = _table(manifest).bucket_width
    touched = batch.select(_bucket(key, bucket_width).alias("bucket")).distinct()
    cols = batch.columns
    current = _rows(spark, root, _with_table(manifest, touched)).select(*cols)
    written = _write(merge(current, batch.select(*cols)), root, key, bucket_width, latest + 1)
    _commit(root, latest + 1, manifest.join(touched, "bucket", "left_anti")
            .unionByName(touched.withColumn("written", F.lit(written)), allowMissingColumns=True))
    return latest + 1
