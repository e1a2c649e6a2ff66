"""All-or-nothing publishing of a set of tables.

Spark has no transaction spanning several tables, so a load writes every
table of a run into its own fresh run folder and, only after all of them are
written and reconciled, records the run in a ``_published`` marker folder.
Readers follow the latest published run, so a failed load leaves the
previous tables in place and a half-written run is never seen.  Markers and
runs are plain files in a shared folder; nothing is overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def new_run(target: str) -> tuple[str, str]:
    """A sortable run id and its folder below ``target``."""
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return run_id, f"{target.rstrip('/')}/runs/{run_id}"


def publish(spark: SparkSession, target: str, run_id: str, run_folder: str) -> None:
    """Record ``run_id`` as the latest complete run of ``target``."""
    marker = spark.createDataFrame([(run_id, run_folder)], "run_id string, run_folder string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{target.rstrip('/')}/_published/{run_id}")


def publish_table(spark: SparkSession, target: str, name: str, table: DataFrame) -> DataFrame:
    """Write one table as a run of its own, publish it and return it as stored."""
    run_id, run = new_run(target)
    table.write.parquet(table_path(run, name))
    publish(spark, target, run_id, run)
    return spark.read.parquet(table_path(run, name))


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest published run, or None when nothing is published."""
    try:
        markers = spark.read.schema("run_id string, run_folder string").json(
            f"{target.rstrip('/')}/_published/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = markers.orderBy(F.col("run_id").desc()).select("run_folder").first()
    return row["run_folder"] if row else None


def table_path(run_folder: str, table: str) -> str:
    return f"{run_folder}/tables/{table}"


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table of the latest published run."""
    run = latest_run(spark, target)
    if run is None:
        raise ValueError(f"nothing published below {target}")
    return spark.read.parquet(table_path(run, table))
