"""DuckDB statement of the integrity report; the tests compare the report with it.

A CSV table's cells are cut at commas, which is enough for the columns used here:
no cell before them holds a comma.
"""

from quayside.plans.integrity import CSV_TABLES, REFERENCES

#: Place of the reference columns in their CSV files.
_CSV_COLUMNS = {"fiscal_invoices": {"order_id": 2}, "stock_movements": {"product_variant_id": 2}}


def _table(name: str) -> str:
    if name not in CSV_TABLES:
        return name
    cell = "NULLIF(TRIM(SPLIT_PART(line, ',', {})), '')"
    columns = {"id": 1} | _CSV_COLUMNS.get(name, {})
    cells = ", ".join(f"TRY_CAST({cell.format(place)} AS BIGINT) AS {column}" for column, place in columns.items())
    return (f"(SELECT {cells} FROM csv_lines WHERE file_name = '{name}.csv' "
            f"AND line_no > (SELECT MIN(line_no) FROM csv_lines WHERE file_name = '{name}.csv'))")


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(f"""
SELECT '{r.child}' AS child_table, '{r.column}' AS child_column, '{r.parent}' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) - COUNT(c.{r.column}) AS nulls,
       COUNT(*) FILTER (c.{r.column} IS NOT NULL AND p.id IS NULL) AS orphan_rows,
       COUNT(DISTINCT c.{r.column}) FILTER (p.id IS NULL) AS orphan_values
FROM {_table(r.child)} c LEFT JOIN (SELECT DISTINCT id FROM {_table(r.parent)}) p ON p.id = c.{r.column}
""" for r in REFERENCES)
