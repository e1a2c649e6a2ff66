"""Intermediate tables in the shared folder that go as soon as nothing reads them any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import fresh_folder


class Scratch:
    """Tables of one run in a folder of their own; only these can be removed."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, fresh_folder(spark, purpose)
        self.held: set[str] = set()

    def store(self, table: DataFrame, name: str) -> DataFrame:
        """Write ``table`` and return it as read from there."""
        table.write.parquet(f"{self.folder}/{name}")  # fails if the folder exists
        self.held.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        """Remove stored tables.  What was computed from them must be stored itself by now."""
        for name in names:
            self.held.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
