"""Exact deduplication of a growing document folder with keyed streaming state.

Documents arrive as Parquet files in a folder.  A Structured Streaming
aggregation reads each file once and keeps, per text digest and without
expiry, how many rows had it, the identifier of the row that stays and the
file that holds it.  The state lives in RocksDB on the executors' disks and is
checkpointed to the shared folder, so a later run only reads new files and a
lost executor's part is restored.

A digest that was seen more than once is only a hint.  The rows behind such
hits are compared by their whole text before any of them counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.session import fresh_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WRITE_BUFFER_MB = 4


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, folder: str, state: str,
                 digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Feed the folder's new files into the state at ``state`` and return what is known.

    Columns: digest, doc_id (the largest one seen), path (the file that holds
    that row), n (rows seen).  Calling it again with the same ``state`` reads
    only files that arrived since.
    """
    schema = spark.read.parquet(folder).select("doc_id", "text").schema
    # A stream takes a table that is one file, not a folder, only as a pattern.
    pattern = f"{folder.rstrip('/')[:-1]}[{folder.rstrip('/')[-1]}]"
    seen = (spark.readStream.schema(schema).parquet(pattern)
            .select(digest(F.coalesce("text", F.lit(""))).alias("digest"),
                    F.struct("doc_id", F.col("_metadata.file_path").alias("path")).alias("row"))
            .groupBy("digest").agg(F.max("row").alias("row"), F.count(F.lit(1)).alias("n")))

    def store(changed: DataFrame, _: int) -> None:
        changed.write.mode("append").parquet(f"{state}-changes")  # a repeated batch adds equal rows

    # By default RocksDB reserves megabytes on disk in advance for each partition of the state.
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
                "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": str(WRITE_BUFFER_MB)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (seen.writeStream.foreachBatch(store).outputMode("update")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
    finally:  # a query keeps the settings it started with
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    newest = spark.read.parquet(f"{state}-changes").groupBy("digest").agg(F.max(F.struct("n", "row")).alias("last"))
    return newest.select("digest", "last.row.doc_id", "last.row.path", "last.n")


def exact_copies(spark: SparkSession, folder: str, state: str | None = None,
                 digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Every document of ``folder`` with the copy of its text that stays.

    Returns doc_id, keep_id (largest doc_id with the same text), group_size,
    kept, text_sha256 and keep_path (the file that holds the row that stays;
    null for a text that occurs once).

    A null text counts as empty, so null and empty texts are copies of each
    other.  A null doc_id is smaller than any other.  Rows that repeat a whole
    document, identifier included, are all counted in group_size and share its
    ``kept``.  An empty folder table gives no rows.  Other columns are ignored.
    """
    state = state or fresh_folder(spark, "dedup-state")
    hits = f"{state}-hits"
    update_state(spark, folder, state, digest).where("n > 1").write.mode("overwrite").parquet(hits)
    # Hits grow with the corpus, so they are dealt out, never sent to all tasks.
    hit = spark.read.parquet(hits).select("digest", "path").hint("merge")

    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(folder).select("doc_id", text.alias("text"), digest(text).alias("digest"))
    # Equal texts meet in the map-side half of this aggregate: a text with
    # millions of copies is sent once per task.
    groups = (docs.join(hit, "digest").groupBy("digest", "path", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    checked = f"{state}-checked"
    groups.write.mode("overwrite").parquet(checked)
    groups = spark.read.parquet(checked)

    # Different texts under one digest: only these need their text in the join.  There are
    # hardly ever any; once stored, Spark knows so and leaves all other texts where they are.
    groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select(
        "digest", F.lit(True).alias("mixed")).write.mode("overwrite").parquet(f"{state}-mixed")
    mixed = spark.read.parquet(f"{state}-mixed")
    exact = F.when(F.col("mixed"), F.col("text")).alias("exact")
    kept = groups.join(mixed, "digest", "left").select("digest", exact, "path", "keep_id", "group_size")
    rows = docs.join(mixed, "digest", "left").select(
        "doc_id", "digest", exact, sha256_hex(F.col("text")).alias("text_sha256"))
    same = (rows["digest"] == kept["digest"]) & rows["exact"].eqNullSafe(kept["exact"])
    joined = rows.join(kept, same, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256", F.col("path").alias("keep_path"))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a table folder."""
    return exact_copies(spark, f"{folder}/documents.parquet")
