"""Spark session and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "quayside",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for these jobs.

    Adaptive execution stays on so that Spark re-plans joins against measured
    shuffle sizes, coalesces small partitions and splits skewed ones (one
    product variant and the walk-in customer each carry a large share of the
    rows).  Only the settings given here are changed; a cluster's own defaults
    win for everything else.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate or published tables put them below this
    folder, which every executor can reach.  The setting is read from the
    session; a missing setting is an error rather than a silent fall-back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
