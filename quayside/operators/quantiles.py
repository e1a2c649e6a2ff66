"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which a global statistic over a very large table cannot afford.  This
operator finds exact order statistics with partitioned work only:

1. values are pre-aggregated to ``(value, multiplicity)`` with map-side
   combining, so a value repeated a billion times is one row;
2. approximate quantiles of the distinct values cut them into ``buckets``
   value ranges of similar size (a deterministic bucket id, unlike a
   partition id);
3. per-bucket counts (``buckets`` rows) give each bucket's first rank, and a
   running sum within each bucket gives every distinct value its rank range;
4. only the values covering the wanted ranks survive, and each quantile
   interpolates linearly between the order statistics at ``floor`` and
   ``ceil`` of ``p * (n - 1)``.

Every window is partitioned by bucket, except one over the ``buckets``-row
table of bucket totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def exact_quantiles(df: DataFrame, column: str, probs, buckets: int | None = None) -> DataFrame:
    """Rows ``(q, value)`` for each probability with at least one value.

    Nulls (and NaN) are ignored; the result is empty for an empty column.
    """
    probs = [float(p) for p in probs]
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = vals.groupBy("v").agg(F.count("*").alias("c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.agg(F.percentile_approx("v", cuts, 10000)).scalar()
    bucketed = (counts.withColumn("bounds", bounds)
                      .withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("v"))))
                      .drop("bounds"))
    totals = bucketed.groupBy("bucket").agg(F.sum("c").alias("bc"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("bucket", F.coalesce(F.sum("bc").over(before), F.lit(0)).alias("start"),
                            F.sum("bc").over(Window.partitionBy()).alias("n"))
    within = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (bucketed.join(F.broadcast(offsets), "bucket")
                      .withColumn("end", F.col("start") + F.sum("c").over(within))
                      .withColumn("begin", F.col("end") - F.col("c")))
    n = F.col("n")
    h = [F.lit(p) * (n - F.lit(1)) for p in probs]
    targets = F.array(*[F.struct(F.lit(p).alias("p"), F.floor(x).alias("lo"), F.ceil(x).alias("hi"),
                                 (x - F.floor(x)).alias("frac")) for p, x in zip(probs, h)])

    def covers(r: Column) -> Column:
        return (r >= F.col("begin")) & (r < F.col("end"))

    hits = (ranked.withColumn("t", targets)
                  .select("v", "begin", "end",
                          F.explode(F.filter("t", lambda t: covers(t["lo"]) | covers(t["hi"]))).alias("t")))
    picked = (hits.groupBy(F.col("t.p").alias("q"))
                  .agg(F.max(F.when(covers(F.col("t.lo")), F.col("v"))).alias("v_lo"),
                       F.max(F.when(covers(F.col("t.hi")), F.col("v"))).alias("v_hi"),
                       F.first("t.frac").alias("frac")))
    return picked.select("q", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"))


def quantile_row(df: DataFrame, column: str, named_probs: dict, buckets: int | None = None) -> DataFrame:
    """One row with one column per named probability (null when the column is empty)."""
    qs = exact_quantiles(df, column, list(named_probs.values()), buckets)
    return qs.agg(*[F.max(F.when(F.col("q") == F.lit(float(p)), F.col("value"))).alias(name)
                    for name, p in named_probs.items()])
