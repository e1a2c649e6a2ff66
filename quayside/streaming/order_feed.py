"""The order change feed applied continuously to the order table.

Two layouts are offered.  :func:`start_upsert` keeps a materialized order
table (:mod:`quayside.sinks.versioned`): every micro-batch is merged into the
id-range buckets it touches and committed as the next table version.  The newest
row wins, so a replayed batch, or a new checkpoint that starts again, changes
nothing that is newer.  :func:`start` instead keeps a
base snapshot plus a change log and resolves versions on read, which makes
each batch an append.

In the change-log layout the order table is a base snapshot plus a change log.  The feed is
read as a stream and appended to the change log through Spark's file sink,
whose metadata log makes every micro-batch land exactly once across
failures and restarts.  The current table resolves, per order id, the
newest version among base and log (a feed row wins a tie, exact repeats
count once), so a repeated or older version never replaces a newer one, in
whatever order or batching the feed arrives.  :func:`compact` folds the log
into a new published base when it has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.changes import latest_versions
from quayside.sinks import staged, versioned

#: Order ids per bucket of the materialized order table.
BUCKET_WIDTH = 100_000


def create_table(spark: SparkSession, snapshot: DataFrame, root: str, bucket_width: int = BUCKET_WIDTH) -> None:
    """Write the order snapshot as version 0 of the materialized order table."""
    versioned.create(spark, snapshot, root, "id", bucket_width)


def _merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    return latest_versions(current, batch, "id", "updated_at")


def start_upsert(spark: SparkSession, feed_dir: str, schema, root: str, checkpoint: str,
                 available_now: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Upsert each micro-batch of the feed into the materialized order table."""
    feed = spark.readStream.schema(schema).parquet(feed_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        versioned.upsert(batch, root, _merge, "id")

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def table(spark: SparkSession, root: str) -> DataFrame:
    """The materialized order table at its latest version."""
    return versioned.read(spark, root)


def start(spark: SparkSession, feed_dir: str, schema, log_dir: str, checkpoint: str,
          available_now: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Start appending the feed arriving under ``feed_dir`` to the change log."""
    feed = spark.readStream.schema(schema).parquet(feed_dir)
    writer = (feed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(log_dir)


def change_log(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """The committed change log (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(log_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def current(spark: SparkSession, base: DataFrame, log_dir: str) -> DataFrame:
    """The order table now: newest version per id over base and change log."""
    return latest_versions(base, change_log(spark, log_dir, base.schema), "id", "updated_at")


def compact(spark: SparkSession, base: DataFrame, log_dir: str, target: str) -> str:
    """Write the current table as a new published base below ``target``."""
    run_id, run = staged.new_run(target)
    current(spark, base, log_dir).write.parquet(staged.table_path(run, "orders"))
    staged.publish(spark, target, run_id, run)
    return run
