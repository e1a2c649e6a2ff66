"""DuckDB statement of the retention report; the tests compare the report with it."""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, total FROM shop_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, UNNEST(range(0, date_diff('month', cohort_month, (SELECT MAX(month) FROM o)) + 1)) AS months_after FROM sizes),
seen AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after, COUNT(DISTINCT customer_id) AS active, SUM(total) AS revenue
         FROM o JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(months_after AS INTEGER) AS months_after, cohort_size, COALESCE(active, 0) AS active,
       COALESCE(active, 0) / CAST(cohort_size AS DOUBLE) AS retention, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM grid LEFT JOIN seen USING (cohort_month, months_after)
"""
