"""DuckDB statements of what the segmentation reports return; the tests compare each report with its statement."""

from quayside.plans.sql_common import SALES_LINES_CTE

_METRICS = f"""
WITH {SALES_LINES_CTE},
rf AS (SELECT customer_id, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue,
              CAST(COUNT(DISTINCT id) AS BIGINT) AS frequency
       FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
dv AS (SELECT customer_id, CAST(COUNT(DISTINCT category_id) AS BIGINT) AS categories
       FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
metrics AS (SELECT rf.customer_id, rf.revenue, rf.frequency,
                   CAST(rf.revenue AS DOUBLE) / rf.frequency AS avg_ticket, dv.categories
            FROM rf JOIN dv USING (customer_id)),
elite AS (SELECT * FROM metrics WHERE categories >= 13
          ORDER BY avg_ticket DESC NULLS FIRST, customer_id ASC LIMIT 10),
cohort_lines AS (SELECT l.line_id, l.customer_id, l.category_id, c.name AS category_name, l.quantity
                 FROM lines l JOIN elite e ON l.customer_id = e.customer_id
                 JOIN categories c ON l.category_id = c.id)
"""

ELITE_TOP_CATEGORY_SQL = _METRICS + """
SELECT category_id, category_name, CAST(SUM(quantity) AS BIGINT) AS units
FROM cohort_lines GROUP BY category_id, category_name
ORDER BY units DESC NULLS FIRST, category_id LIMIT 1
"""

ELITE_TOP_CUSTOMERS_SQL = _METRICS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_ticket DESC NULLS FIRST, customer_id) AS INTEGER) AS rank,
       customer_id, avg_ticket, categories
FROM elite
"""

ELITE_CATEGORY_RANKING_SQL = _METRICS + """,
units AS (SELECT category_id, category_name, CAST(SUM(quantity) AS BIGINT) AS units
          FROM cohort_lines GROUP BY category_id, category_name)
SELECT category_id, category_name, units,
       CAST(units AS DOUBLE) / SUM(units) OVER () AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY units DESC NULLS FIRST, category_id) AS INTEGER) AS rank
FROM units
"""

COHORT_LINES_SQL = _METRICS + """
SELECT line_id, customer_id, category_id, category_name, quantity FROM cohort_lines
"""

CUSTOMER_METRICS_SQL = _METRICS + """
SELECT customer_id, revenue, frequency, avg_ticket, categories FROM metrics
"""

MIN_DIVERSITY_SQL = _METRICS + """
SELECT customer_id, categories FROM dv WHERE categories >= 13
"""

AVERAGE_TICKET_SQL = _METRICS + """
SELECT customer_id, revenue, frequency, CAST(revenue AS DOUBLE) / frequency AS avg_ticket FROM rf
"""

REVENUE_FREQUENCY_SQL = """
SELECT customer_id, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS frequency
FROM shop_orders GROUP BY customer_id
"""

CATEGORY_DIVERSITY_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT customer_id, CAST(COUNT(DISTINCT category_id) AS BIGINT) AS categories
FROM lines GROUP BY customer_id
"""

CATEGORY_UNITS_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT c.id AS category_id, c.name AS category_name, CAST(SUM(l.quantity) AS BIGINT) AS units
FROM lines l JOIN categories c ON l.category_id = c.id GROUP BY c.id, c.name
"""

SALES_LINES_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT line_id, order_id, customer_id, placed_at, channel, total, product_variant_id,
       product_id, product_name, category_id, quantity FROM lines
"""

ELITE_COHORT_TREND_SQL = _METRICS + """,
months AS (SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, COUNT(DISTINCT customer_id) AS active_customers,
                  CAST(SUM(total) AS DECIMAL(38,2)) AS month_revenue
           FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM elite) GROUP BY 1),
mix AS (SELECT CAST(date_trunc('month', l.placed_at) AS DATE) AS month, l.category_id, c.name AS category_name,
               CAST(SUM(l.quantity) AS BIGINT) AS units
        FROM lines l JOIN elite e ON l.customer_id = e.customer_id JOIN categories c ON l.category_id = c.id GROUP BY 1, 2, 3)
SELECT month, category_id, category_name, units, CAST(units AS DOUBLE) / NULLIF(SUM(units) OVER (PARTITION BY month), 0) AS unit_share,
       active_customers, month_revenue
FROM months LEFT JOIN mix USING (month)
"""
