"""Rounding and money formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double half to even at ``digits`` places, scaling first.

    This is the rounding of a scaled binary double (as array libraries do it),
    which differs from ``bround`` on values such as 1.015.
    """
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def decimal_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero, computed in exact decimals.

    The operands are narrowed so that the quotient keeps twelve fraction digits
    before the final rounding; Spark's ``avg`` keeps fewer and would round
    twice.  Returns ``decimal(38, digits)``; null when ``count`` is zero.
    """
    q = F.try_divide(total.cast("decimal(28,2)"), count.cast("decimal(18,0)"))
    return F.round(q, digits).cast(f"decimal(38,{digits})")


def money_text(amount: Column, prefix: str = "R$ ") -> Column:
    """Money as text: prefix, optional minus sign, two decimals, no grouping."""
    cents = F.round(amount.cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.when(amount.isNotNull(), F.concat(F.lit(prefix), cents.cast("string")))


def abs_gap(a: Column, b: Column, digits: int = 2) -> Column:
    """``|a - b|`` in exact decimals, rounded half away from zero."""
    return F.round(F.abs(a - b), digits)
