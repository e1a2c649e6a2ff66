"""Relational databases over JDBC.

Reads run in parallel ranges of a numeric key: Spark issues one query per
partition over ``[lower, upper)`` slices of ``partition_column``.  Writes go
out in batches of ``batch_size`` rows per statement from every partition in
parallel; each partition commits on its own, so a multi-table load that
must be all-or-nothing should be staged with :mod:`quayside.sinks.staged`
and copied once complete.  The database driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 8,
               properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """The result of ``query`` as a DataFrame, read in parallel key ranges
    when ``partition_column`` and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower is None or upper is None:
            raise ValueError("parallel reads need lower and upper bounds of the partition column")
        return (reader.option("dbtable", f"({query}) AS q")
                      .option("partitionColumn", partition_column)
                      .option("lowerBound", lower).option("upperBound", upper)
                      .option("numPartitions", partitions).load())
    return reader.option("query", query).load()


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 1000, mode: str = "append",
                partitions: int | None = None, properties: dict | None = None) -> None:
    """Insert ``df`` into ``table`` in batches, ``partitions`` connections at a time."""
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table) \
                .option("batchsize", batch_size).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
