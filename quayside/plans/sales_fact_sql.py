"""DuckDB statement of what the sales table holds; the tests compare the job with it."""

from quayside.plans.orders_sql import SNAPSHOT_UPSERT_SQL

SALES_FACT_SQL = f"""
WITH o AS ({SNAPSHOT_UPSERT_SQL}),
lines AS (SELECT i.id AS line_id, i.order_id, o.customer_id, o.channel, o.status, CAST(o.placed_at AS DATE) AS day, p.id AS product_id,
                 p.name AS product_name, p.category_id, i.quantity, i.line_total, o.total
          FROM (SELECT DISTINCT * FROM order_items) i JOIN o ON o.id = i.order_id
          JOIN product_variants v ON v.id = i.product_variant_id JOIN products p ON p.id = v.product_id)
SELECT line_id, order_id, customer_id, channel, status, day, product_id, product_name, category_id, quantity, line_total,
       CAST(total AS DOUBLE) * CAST(line_total AS DOUBLE) / NULLIF(CAST(SUM(line_total) OVER (PARTITION BY order_id) AS DOUBLE), 0) AS revenue
FROM lines
"""
