"""Window steps over per-key ordered series.

All windows are partitioned by the series key (a product name) and run over
already aggregated monthly rows, so a partition holds one series of at most
one row per month, whatever the size of the line table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quayside.functions.numbers import round_half_even


def previous_value(df: DataFrame, key: str, order: str, value: str, out: str = "previous",
                   n: int = 1) -> DataFrame:
    """The value ``n`` rows earlier in the key's series; null on its first rows."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn(out, F.lag(value, n).over(w))


def trailing_mean(key: str, order: str, value: str, window: int = 3, digits: int = 2) -> Column:
    """Mean of the ``window`` preceding rows (current row excluded), rounded
    half to even; null until ``window`` non-null preceding values exist."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-window, -1)
    full = F.count(value).over(w) == F.lit(window)
    return F.when(full, round_half_even(F.avg(value).over(w), digits))


def position_in_series(key: str, order: str) -> Column:
    """1-based position of a row within its key's series."""
    return F.row_number().over(Window.partitionBy(key).orderBy(order)).cast("int")
