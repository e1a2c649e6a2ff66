"""Change-feed merges and exact de-duplication.

An order snapshot and a feed of later versions are merged by keeping, per
key, the version with the greatest ``updated_at``; a feed row wins a tie
with the snapshot, and exact repeats count once.  Only the feed is
aggregated, to its newest version per id.  A feed that is small next to the
snapshot is sent to the snapshot's tasks, which Spark decides by its size, so
the snapshot need not be moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_versions(snapshot: DataFrame, feed: DataFrame, key: str = "id",
                    version: str = "updated_at", added: str | None = None) -> DataFrame:
    """One row per key: the newest version among snapshot and feed rows.

    The snapshot has each key once.  With ``added``, a column of that name tells
    whether only the feed has the key."""
    row = F.struct(*[F.col(f"`{c}`") for c in snapshot.columns])
    newest = feed.groupBy(key).agg(F.max_by(row, F.col(version)).alias("_new"))
    both = snapshot.select(key, row.alias("_old")).join(newest, key, "left")
    stays = F.col("_new").isNull() | (F.col("_old")[version] > F.col("_new")[version])
    kept = both.select(F.when(stays, F.col("_old")).otherwise(F.col("_new")).alias("_row"), F.lit(False).alias("_added"))
    more = newest.join(snapshot.select(key), key, "left_anti").select("_new", F.lit(True))
    return kept.union(more).select("_row.*", *([F.col("_added").alias(added)] if added else []))


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal to nulls) collapse to one."""
    return df.distinct()
