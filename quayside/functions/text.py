"""Text cleaning and CSV line parsing as column expressions.

A CSV line is split into its cells by one regular expression evaluated inside
the JVM, so parsing runs in whole-stage code and scales with the number of
lines like any other projection.  The dialect is the common one: comma
separators, cells optionally wrapped in double quotes, a doubled quote inside
quotes standing for one quote.  A quote that does not open a cell is literal.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The characters trimmed from cells: every character Python's
#: ``str.isspace`` accepts (Unicode white space plus the ASCII separators
#: 0x1C-0x1F; the highest is U+3000), derived from that rule rather than
#: listed by hand.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

#: One cell after a leading comma: a quoted cell ending at a comma or the end
#: of the line, or else any run of non-comma characters.  The possessive
#: repeats never go back, so a cell's length is not limited by the stack.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def trim_all(c: Column) -> Column:
    """Remove leading and trailing white space of every Unicode kind."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trim, then turn an empty result into null; other text is kept as is."""
    t = trim_all(c)
    return F.when(t != F.lit(""), t)


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """Split a CSV text line into an array of its cells, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    return F.transform(raw, _unquote)
