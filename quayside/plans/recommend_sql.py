"""DuckDB statements of what the recommendation reports return; the tests compare each report with its statement."""

from quayside.plans.sql_common import SALES_LINES_CTE

INTERACTIONS_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT DISTINCT customer_id, product_id, product_name FROM lines
WHERE product_name IS NOT NULL AND product_name NOT IN ('asdf')
"""

CROSSTAB_SQL = f"""
WITH i AS ({INTERACTIONS_SQL})
SELECT customer_id, product_name, CAST(COUNT(*) AS BIGINT) AS weight
FROM i WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""


def _similarities(weights: str) -> str:
    """Weights (w), their norms (n) and the similarity of every pair (s)."""
    return f"""
WITH w AS ({weights}),
n AS (SELECT product_name, SUM(CAST(weight AS DOUBLE) * weight) AS norm2 FROM w GROUP BY 1),
d AS (SELECT x.product_name AS item, y.product_name AS other_item,
             SUM(CAST(x.weight AS DOUBLE) * y.weight) AS dot
      FROM w x JOIN w y ON x.customer_id = y.customer_id AND x.product_name <> y.product_name
      GROUP BY 1, 2),
s AS (SELECT d.item, d.other_item, d.dot / sqrt(na.norm2 * nb.norm2) AS similarity
      FROM d JOIN n na ON na.product_name = d.item JOIN n nb ON nb.product_name = d.other_item)
"""


_SIM = _similarities(CROSSTAB_SQL)

COSINE_SQL = _SIM + "SELECT item, other_item, similarity FROM s WHERE similarity > 0"

RECOMMEND_TOP_K_SQL = _SIM + """,
cand AS (SELECT n.product_name, ROUND(COALESCE(s.similarity, 0.0), 6) AS similarity
         FROM n LEFT JOIN s ON s.other_item = n.product_name AND s.item = 'Lanterna de Popa 360'
         WHERE n.product_name <> 'Lanterna de Popa 360'
           AND EXISTS (SELECT 1 FROM n t WHERE t.product_name = 'Lanterna de Popa 360'))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY similarity DESC, product_name) AS INTEGER) AS rank,
       product_name, similarity
FROM cand ORDER BY similarity DESC, product_name LIMIT 5
"""

FILTER_EXCLUDED_SQL = "SELECT id, name FROM products WHERE name IS NOT NULL AND name NOT IN ('asdf')"

_CUSTOMER_LISTS = """,
scored AS (SELECT w.customer_id, s.item AS product_name, ROUND(SUM(w.weight * s.similarity), 6) AS score
           FROM w JOIN s ON s.other_item = w.product_name GROUP BY 1, 2),
lists AS (SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS INTEGER) AS rank,
                 product_name, score
          FROM scored ANTI JOIN w USING (customer_id, product_name) WHERE score > 0 QUALIFY rank <= 5)
"""

CUSTOMER_RECOMMENDATIONS_SQL = _SIM + _CUSTOMER_LISTS + "SELECT customer_id, rank, product_name, score FROM lists"


def _weights_of(period: str) -> str:
    return f"""
WITH {SALES_LINES_CTE}
SELECT customer_id, product_name, COUNT(DISTINCT product_id) AS weight FROM lines
WHERE product_name IS NOT NULL AND product_name NOT IN ('asdf') AND customer_id IS NOT NULL AND {period} GROUP BY 1, 2
"""


RECOMMENDATION_BACKTEST_SQL = _similarities(_weights_of("CAST(placed_at AS DATE) < DATE '2026-01-01'")) + _CUSTOMER_LISTS + f""",
later AS ({_weights_of("CAST(placed_at AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'")}),
purchases AS (SELECT customer_id, product_name FROM later ANTI JOIN w USING (customer_id, product_name)
              WHERE customer_id IN (SELECT customer_id FROM w)),
buyers AS (SELECT DISTINCT customer_id FROM purchases),
sellers AS (SELECT product_name, COUNT(*) AS held FROM w GROUP BY 1),
popular AS (SELECT customer_id, product_name FROM (SELECT * FROM buyers CROSS JOIN sellers) ANTI JOIN w USING (customer_id, product_name)
            QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY held DESC, product_name) <= 5),
both_lists AS (SELECT 'similar' AS method, customer_id, product_name FROM lists SEMI JOIN buyers USING (customer_id)
               UNION ALL SELECT 'popular', customer_id, product_name FROM popular),
found AS (SELECT method, COUNT(b.customer_id) AS recommended, COUNT(p.customer_id) AS hits
          FROM (VALUES ('similar'), ('popular')) m(method) LEFT JOIN both_lists b USING (method)
          LEFT JOIN purchases p ON p.customer_id = b.customer_id AND p.product_name = b.product_name GROUP BY 1)
SELECT method, (SELECT COUNT(*) FROM buyers) AS customers, (SELECT COUNT(*) FROM purchases) AS purchases, recommended, hits,
       CAST(hits AS DOUBLE) / NULLIF(recommended, 0) AS precision,
       CAST(hits AS DOUBLE) / NULLIF((SELECT COUNT(*) FROM purchases), 0) AS recall
FROM found
"""
