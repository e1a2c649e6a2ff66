"""SQL fragments shared by the DuckDB statements of the analyses.

The statements state what each report returns in plain SQL over the same
tables, registered under their own names, and serve as the tests' second
opinion.  They are written for DuckDB.
"""

#: The four-table sales-line chain at line grain.
SALES_LINES_CTE = """
lines AS (
    SELECT oi.id AS line_id, oi.order_id, o.customer_id, o.placed_at, o.channel, o.total,
           oi.product_variant_id, pv.product_id, p.name AS product_name, p.category_id,
           oi.quantity
    FROM order_items oi
    JOIN shop_orders o ON oi.order_id = o.id
    JOIN product_variants pv ON oi.product_variant_id = pv.id
    JOIN products p ON pv.product_id = p.id
)"""

#: Portuguese weekday names as a DuckDB list, Monday first.
WEEKDAY_LIST = ("['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', "
                "'Sexta-feira', 'Sábado', 'Domingo']")


def mean_cents(total: str, count: str) -> str:
    """``total / count`` rounded half away from zero to cents, in integer arithmetic."""
    cents = f"CAST(ROUND({total} * 100) AS HUGEINT)"
    q = f"(sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count}))))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"


def half_even(x: str, digits: int = 2) -> str:
    """Half-to-even rounding of a double scaled by ``10**digits``."""
    return f"round_even(CAST({x} AS DOUBLE), {digits})"
