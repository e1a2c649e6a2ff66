"""Type rules for raw text cells, as used when loading CSV exports.

A trimmed, non-blank cell is classified by its shape alone:

* ``-`` optional, then ASCII digits: INTEGER when the magnitude fits 32 bits,
  BIGINT when it fits 64 bits, TEXT beyond that (such as 44-digit keys);
* ``-`` optional, digits, ``.``, digits: NUMERIC;
* ``YYYY-MM-DD`` optionally followed by one white-space character and
  ``HH:MM:SS``: TIMESTAMP (shape only; an impossible date fails when cast);
* anything else: TEXT.

A column's type merges its cells' types: no value < INTEGER < BIGINT <
NUMERIC; TIMESTAMP mixed with any number is TEXT; TEXT absorbs everything;
a column with no values is TEXT.  The merge is associative, commutative and
idempotent, so it runs as a ``bit_or`` aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

INTEGER, BIGINT, NUMERIC, TIMESTAMP, TEXT = "INTEGER", "BIGINT", "NUMERIC", "TIMESTAMP", "TEXT"

#: One bit per cell type, in the order of the merge rules.
TYPE_BITS = {INTEGER: 1, BIGINT: 2, NUMERIC: 4, TIMESTAMP: 8, TEXT: 16}

_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
_TS_RE = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({_WS}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$"
_INT32_MAX = 2147483647
_INT64_MAX = 9223372036854775807


_NUMBER_RE = r"^-?([0-9]+)(?:\.([0-9]+))?$"


def _number_parts(v: Column) -> tuple[Column, Column]:
    """Integer and fraction digits of a number-shaped cell ('' when absent)."""
    return F.regexp_extract(v, _NUMBER_RE, 1), F.regexp_extract(v, _NUMBER_RE, 2)


def _fits(digits: Column, limit: int) -> Column:
    """True when the unsigned digit string (leading zeros allowed) is <= limit.

    Compared as strings of significant digits, so 44-digit keys never go
    through a numeric cast.
    """
    sig = F.ltrim(digits, F.lit("0"))
    top = str(limit)
    return (F.length(sig) < F.lit(len(top))) | ((F.length(sig) == F.lit(len(top))) & (sig <= F.lit(top)))


def with_number_parts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``num_int`` and ``num_frac``: the digit groups of a number-shaped
    cell ('' when absent), computed once per cell in their own projection."""
    whole, frac = _number_parts(F.col(value))
    return df.withColumn("num_int", whole).withColumn("num_frac", frac)


def cell_type(v: Column, whole: Column | None = None, frac: Column | None = None) -> Column:
    """Cell type name of a trimmed cell; null for a null (blank) cell.

    ``whole`` and ``frac`` may be passed in from :func:`with_number_parts`
    so the number pattern is matched once per cell.
    """
    if whole is None or frac is None:
        whole, frac = _number_parts(v)
    is_number = whole != F.lit("")
    is_int = is_number & (frac == F.lit("")) & ~v.contains(".")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(is_int & _fits(whole, _INT32_MAX), F.lit(INTEGER))
            .when(is_int & _fits(whole, _INT64_MAX), F.lit(BIGINT))
            .when(is_int, F.lit(TEXT))
            .when(is_number, F.lit(NUMERIC))
            .when(v.rlike(_TS_RE), F.lit(TIMESTAMP))
            .otherwise(F.lit(TEXT)))


def type_bit(cell_type_col: Column) -> Column:
    """The merge bit of a cell type name (0 for a null cell)."""
    expr = F.lit(0)
    for name, bit in TYPE_BITS.items():
        expr = F.when(cell_type_col == F.lit(name), F.lit(bit)).otherwise(expr)
    return expr.cast("int")


def merged_type(bits: Column) -> Column:
    """SQL type of a column from the ``bit_or`` of its cells' bits."""
    def has(t):
        return (bits.bitwiseAND(F.lit(TYPE_BITS[t]))) != F.lit(0)
    return (F.when(bits.isNull() | (bits == F.lit(0)), F.lit(TEXT))
            .when(has(TEXT), F.lit(TEXT))
            .when(has(TIMESTAMP) & (bits != F.lit(TYPE_BITS[TIMESTAMP])), F.lit(TEXT))
            .when(has(TIMESTAMP), F.lit(TIMESTAMP))
            .when(has(NUMERIC), F.lit(NUMERIC))
            .when(has(BIGINT), F.lit(BIGINT))
            .otherwise(F.lit(INTEGER)))


def integer_digits(v: Column, whole: Column | None = None) -> Column:
    """Significant digits before the decimal point of a number-shaped cell."""
    if whole is None:
        whole, _ = _number_parts(v)
    return F.when(whole != F.lit(""), F.greatest(F.length(F.ltrim(whole, F.lit("0"))), F.lit(1)))


def fraction_digits(v: Column, frac: Column | None = None) -> Column:
    """Digits after the decimal point of a NUMERIC-shaped cell."""
    if frac is None:
        _, frac = _number_parts(v)
    return F.when(frac != F.lit(""), F.length(frac))


def spark_type(sql_type: Column, int_digits: Column, frac_digits: Column) -> Column:
    """Spark SQL type name for a merged column type.

    NUMERIC becomes ``decimal(p, s)`` with ``s`` the most fraction digits and
    ``p = max(18, most integer digits + s)``; beyond 38 digits it stays text.
    """
    s = F.coalesce(frac_digits, F.lit(0))
    p = F.greatest(F.lit(18), F.coalesce(int_digits, F.lit(1)) + s)
    decimal = F.when(p <= F.lit(38), F.format_string("decimal(%d,%d)", p, s)).otherwise(F.lit("string"))
    return (F.when(sql_type == F.lit(INTEGER), F.lit("int"))
            .when(sql_type == F.lit(BIGINT), F.lit("bigint"))
            .when(sql_type == F.lit(TIMESTAMP), F.lit("timestamp_ntz"))
            .when(sql_type == F.lit(NUMERIC), decimal)
            .otherwise(F.lit("string")))


def try_convert(v: Column, type_name: str) -> Column:
    """Convert a trimmed cell to ``type_name``; null when it does not convert."""
    if type_name == "string":
        return v
    if type_name == "timestamp_ntz":
        spaced = F.regexp_replace(v, rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_WS}", "$1 ")
        return spaced.try_cast("timestamp_ntz")
    return v.try_cast(type_name)


def convert_or_fail(v: Column, type_name: str, where: Column) -> Column:
    """Convert a cell, raising an error that names ``where`` when it cannot.

    Like an ANSI cast, the check runs wherever Spark evaluates the
    expression; restrict rows with filters on the raw text, before the
    conversion, rather than on the converted value.
    """
    converted = try_convert(v, type_name)
    if type_name == "string":
        return converted
    message = F.concat(F.lit(f"value does not convert to {type_name}: "), where,
                       F.lit(" value="), v)
    return F.when(v.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)
