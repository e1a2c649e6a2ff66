"""Data-quality profiles of the orders table.

These reports diagnose the table without changing it: its shape, creation
date range, order-total distribution, null counts per column, integrity
violations and the spread between typical and extreme totals.  Every
statistic is a single distributed aggregate (or, for exact quantiles, the
partitioned selection in :mod:`quayside.operators.quantiles`); nothing is
gathered to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType

from quayside.functions.dates import iso_weekday, month_start, weekday_name
from quayside.functions.numbers import abs_gap, decimal_mean, money_text
from quayside.operators.quantiles import quantile_row
from quayside.sources.tables import RetailTables


def shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count("*").cast("bigint").alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def summary(df: DataFrame, time: str = "created_at", amount: str = "total") -> DataFrame:
    """Row count, first and last ``time``, and min, max and mean ``amount``."""
    return df.agg(F.count("*").cast("bigint").alias("total_rows"),
                  F.min(time).alias(f"first_{time}"), F.max(time).alias(f"last_{time}"),
                  F.min(amount).alias(f"min_{amount}"), F.max(amount).alias(f"max_{amount}"),
                  decimal_mean(F.sum(amount), F.count(amount)).alias(f"mean_{amount}"))


def summary_text(profile: DataFrame, amount: str = "total") -> DataFrame:
    """The money figures of :func:`summary` as ``R$`` text."""
    return profile.select(*[money_text(F.col(f"{k}_{amount}")).alias(f"{k}_{amount}_text")
                            for k in ("min", "max", "mean")])


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, every column listed: ``(column_name, position, nulls)``.

    Floating columns count NaN as missing too.  One aggregate computes all
    counts; the single result row is then unpivoted.
    """
    fields = df.schema.fields

    def missing(f):
        c = F.col(f"`{f.name}`")
        test = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        return F.count_if(test).cast("bigint")

    wide = df.agg(*[missing(f).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.col(f"n{i}").alias("nulls")) for i, f in enumerate(fields)])
    return wide.select(F.inline(rows))


def describe(df: DataFrame, column: str = "total") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max."""
    x = F.col(column).cast("double")
    basic = df.agg(F.count(x).cast("bigint").alias("count"), F.avg(x).alias("mean"),
                   F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    quart = quantile_row(df, column, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = quart.select(F.struct("q1", "median", "q3")).scalar()
    return basic.select("count", "mean", "std", "min", q["q1"].alias("q1"), q["median"].alias("median"),
                        q["q3"].alias("q3"), "max")


def amount_spread(df: DataFrame, column: str = "total") -> DataFrame:
    """Mean, median, max, and how far and how many times the max lies above
    the mean.  A diagnosis only: no cut-off, no row removed."""
    x = F.col(column).cast("double")
    med = quantile_row(df, column, {"median": 0.5}).select("median").scalar()
    base = df.agg(F.avg(x).alias("mean"), F.max(x).alias("max"))
    return base.select("mean", med.alias("median"), "max",
                       (F.col("max") - F.col("mean")).alias("max_minus_mean"),
                       F.when(F.col("mean") != F.lit(0.0), F.col("max") / F.col("mean")).alias("max_over_mean"))


def integrity(df: DataFrame) -> DataFrame:
    """Violations per check: null keys, null or negative totals, and totals
    that disagree with subtotal minus discount."""
    checks = {
        "id_null": F.col("id").isNull(),
        "customer_id_null": F.col("customer_id").isNull(),
        "created_at_null": F.col("created_at").isNull(),
        "total_null": F.col("total").isNull(),
        "total_negative": F.col("total") < F.lit(0),
        "total_mismatch": (F.col("total").isNotNull() & F.col("subtotal").isNotNull()
                           & F.col("discount_amount").isNotNull()
                           & (F.col("total") != F.col("subtotal") - F.col("discount_amount"))),
    }
    wide = df.agg(*[F.count_if(c).cast("bigint").alias(k) for k, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(k).alias("check_name"), F.col(k).alias("violations")) for k in checks])
    return wide.select(F.inline(rows))


def preview(df: DataFrame, key: str = "id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` with their position; a distributed top-n."""
    top = df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col(key).asc_nulls_last())).cast("int")
    return top.select(pos.alias("position"), *df.columns)


def approx_quantiles(df: DataFrame, column: str = "total",
                     probs=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles in one pass: rank error at most ``n / accuracy``."""
    arr = df.agg(F.percentile_approx(column, list(probs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value"))
    return arr.select(F.inline(pairs))


# -- entry points ------------------------------------------------------------

def _orders(spark, folder):
    return RetailTables(spark, folder).orders


def orders_eda_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary(_orders(spark, folder))


def orders_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(_orders(spark, folder)).select("column_name", "position", "nulls")


def profile_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    return shape(_orders(spark, folder))


def profile_describe_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(_orders(spark, folder), "total")


def profile_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity(_orders(spark, folder))


def profile_amount_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return amount_spread(_orders(spark, folder), "total")


def head_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return preview(_orders(spark, folder), "id", 5)


def approx_order_total_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(_orders(spark, folder), "total")


def string_format_money_job(spark: SparkSession, folder: str) -> DataFrame:
    return _orders(spark, folder).select("id", money_text(F.col("total")).alias("total_text"))


def math_round_abs_job(spark: SparkSession, folder: str) -> DataFrame:
    o = _orders(spark, folder)
    gap = abs_gap(F.col("total"), F.col("subtotal") - F.col("discount_amount")).cast("decimal(16,2)")
    return o.select("id", gap.alias("gap"))


def date_trunc_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return _orders(spark, folder).select("id", month_start("placed_at").alias("month"))


def date_iso_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    o = _orders(spark, folder).select("id", iso_weekday(F.to_date("placed_at")).alias("iso_weekday"))
    return o.withColumn("weekday_name", weekday_name("iso_weekday"))


def monthly_revenue_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    o = _orders(spark, folder)
    return (o.groupBy(month_start("placed_at").alias("month"), "channel")
             .agg(F.count("*").cast("bigint").alias("orders"),
                  F.sum("total").cast("decimal(38,2)").alias("revenue")))
