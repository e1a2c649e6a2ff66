"""DuckDB statements of the finance comparisons; the tests compare the reports with them."""

from quayside.plans.orders_sql import SNAPSHOT_UPSERT_SQL

REVENUE_RESTATEMENT_SQL = f"""
WITH cur AS (SELECT c.*, c.id NOT IN (SELECT id FROM shop_orders) AS late FROM ({SNAPSHOT_UPSERT_SQL}) c),
sums AS (SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, SUM(reported) AS reported_revenue, SUM(total) FILTER (late) AS late_revenue,
                SUM(total) AS current_revenue, SUM(total) FILTER (status = 'canceled') AS canceled_revenue, SUM(total) FILTER (status = 'returned') AS returned_revenue
         FROM (SELECT placed_at, NULL AS reported, total, late, status FROM cur UNION ALL SELECT placed_at, total, NULL, NULL, NULL FROM shop_orders) GROUP BY 1),
s AS (SELECT month, COALESCE(reported_revenue, 0) AS r, COALESCE(late_revenue, 0) AS l, COALESCE(current_revenue, 0) AS c,
             COALESCE(canceled_revenue, 0) AS x, COALESCE(returned_revenue, 0) AS b FROM sums)
SELECT month, r AS reported_revenue, l AS late_revenue, c - r - l AS correction, c AS current_revenue, x AS canceled_revenue, b AS returned_revenue,
       c - x - b AS net_revenue
FROM s
"""

# An invoice's order, status and total are its cells 2, 7 and 8; no cell of the file holds a comma.
INVOICE_RECONCILIATION_SQL = f"""
WITH o AS (SELECT id AS order_id, total AS order_total FROM ({SNAPSHOT_UPSERT_SQL})),
cells AS (SELECT string_split(line, ',') AS c FROM csv_lines WHERE file_name = 'fiscal_invoices.csv' AND line_no > 1),
i AS (SELECT TRY_CAST(NULLIF(TRIM(c[2]), '') AS BIGINT) AS order_id, COUNT(*) AS invoices, SUM(TRY_CAST(NULLIF(TRIM(c[8]), '') AS DECIMAL(18,2))) AS invoiced
      FROM cells WHERE TRIM(c[7]) = 'authorized' GROUP BY 1),
j AS (SELECT COALESCE(o.order_id, i.order_id) AS order_id, o.order_id AS known, order_total, COALESCE(invoices, 0) AS invoices, invoiced,
             invoiced - order_total AS gap
      FROM o FULL JOIN i ON o.order_id = i.order_id)
SELECT order_id, order_total, invoices, invoiced, gap,
       CASE WHEN known IS NULL THEN 'no_order' WHEN invoices = 0 THEN 'no_invoice' WHEN gap = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM j
"""
