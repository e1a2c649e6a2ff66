"""DuckDB statements of the product reports; the tests compare the reports with them."""

from quayside.plans.sales_fact_sql import SALES_FACT_SQL

NET_SALES_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
r AS (SELECT i.order_item_id AS line_id, SUM(i.quantity) AS q, SUM(i.quantity * i.unit_refund_amount) AS f
      FROM return_items i JOIN returns t ON t.id = i.return_id WHERE t.status = 'completed' GROUP BY 1),
g AS (SELECT product_name, CAST(date_trunc('month', day) AS DATE) AS month, COALESCE(SUM(quantity), 0) AS units, COALESCE(SUM(q), 0) AS returned_units,
             COALESCE(SUM(revenue), 0) AS revenue, CAST(COALESCE(SUM(f), 0) AS DOUBLE) AS refunds
      FROM s LEFT JOIN r USING (line_id) GROUP BY 1, 2)
SELECT product_name, month, units, returned_units, units - returned_units AS net_units, revenue, refunds, revenue - refunds AS net_revenue FROM g
"""

PROFITABILITY_SQL = f"""
WITH s AS (SELECT f.*, CAST(f.quantity * v.cost_price AS DOUBLE) AS cost FROM ({SALES_FACT_SQL}) f
           JOIN (SELECT DISTINCT id, product_variant_id FROM order_items) i ON i.id = f.line_id JOIN product_variants v ON v.id = i.product_variant_id),
p AS (SELECT product_id, ANY_VALUE(product_name) AS product_name, COALESCE(SUM(revenue), 0) AS revenue, COALESCE(SUM(revenue) FILTER (cost IS NULL), 0) AS uncosted_revenue,
             COALESCE(SUM(revenue) FILTER (cost IS NOT NULL), 0) AS costed, COALESCE(SUM(cost) FILTER (revenue IS NOT NULL), 0) AS cost FROM s GROUP BY 1),
r AS (SELECT *, SUM(revenue) OVER () AS whole, COALESCE(SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead FROM p)
SELECT product_id, product_name, revenue, uncosted_revenue, cost, costed - cost AS profit, (costed - cost) / NULLIF(costed, 0) AS margin,
       CASE WHEN whole > 0 THEN CASE WHEN ahead / whole < 0.8 THEN 'A' WHEN ahead / whole < 0.95 THEN 'B' ELSE 'C' END END AS abc_class
FROM r
"""
