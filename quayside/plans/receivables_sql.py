"""DuckDB statement of what customers owe; the tests compare the report with it."""

from quayside.plans.orders_sql import SNAPSHOT_UPSERT_SQL

RECEIVABLES_SQL = f"""
WITH o AS (SELECT * FROM ({SNAPSHOT_UPSERT_SQL}) WHERE total IS NOT NULL AND status <> 'canceled'),
p AS (SELECT order_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) WHERE status = 'approved' GROUP BY 1),
b AS (SELECT customer_id, total - COALESCE(paid, 0) AS balance, (SELECT MAX(CAST(placed_at AS DATE)) FROM o) - CAST(placed_at AS DATE) AS age
      FROM o LEFT JOIN p ON p.order_id = o.id)
SELECT customer_id, COUNT(*) FILTER (balance > 0) AS open_orders, COALESCE(SUM(balance) FILTER (balance > 0), 0) AS owed,
       COALESCE(SUM(balance) FILTER (balance > 0 AND age <= 30), 0) AS owed_30, COALESCE(SUM(balance) FILTER (balance > 0 AND age BETWEEN 31 AND 60), 0) AS owed_60,
       COALESCE(SUM(balance) FILTER (balance > 0 AND age BETWEEN 61 AND 90), 0) AS owed_90, COALESCE(SUM(balance) FILTER (balance > 0 AND age > 90), 0) AS owed_older,
       COALESCE(-SUM(balance) FILTER (balance < 0), 0) AS overpaid
FROM b WHERE balance <> 0 GROUP BY 1
"""
