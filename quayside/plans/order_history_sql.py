"""DuckDB statement of the order history; the tests compare the job with it."""

ORDER_HISTORY_SQL = """
WITH c AS (SELECT *, 0 AS src FROM shop_orders UNION ALL SELECT *, 1 AS src FROM order_revisions),
v AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY id, updated_at ORDER BY src DESC) = 1)
SELECT id AS order_id, ROW_NUMBER() OVER w AS version, updated_at AS valid_from, LEAD(updated_at) OVER w AS valid_to, LEAD(updated_at) OVER w IS NULL AS is_current,
       channel, customer_id, status, subtotal, discount_amount, total, placed_at
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
"""
