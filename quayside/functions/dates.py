"""Calendar expressions: ISO weekdays, month starts and day spines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Portuguese weekday names, Monday (ISO 1) through Sunday (ISO 7).
WEEKDAY_NAMES_PT = ("Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                    "Sexta-feira", "Sábado", "Domingo")


def as_date(col: Column | str) -> Column:
    """The calendar date of a wall-clock timestamp, without any zone shift."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday number: 1 for Monday through 7 for Sunday."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.weekday(d) + F.lit(1)).cast("int")


def weekday_name(iso_number: Column | str) -> Column:
    """Portuguese name for an ISO weekday number."""
    n = F.col(iso_number) if isinstance(iso_number, str) else iso_number
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_NAMES_PT]), n)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(t), "month")


def day_sequence(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive (null if either is null)."""
    return F.when(first.isNotNull() & last.isNotNull(),
                  F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
