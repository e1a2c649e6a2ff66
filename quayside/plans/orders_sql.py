"""DuckDB statements of what the order maintenance reports return; the tests compare each report with its statement."""

from quayside.plans.sql_common import SALES_LINES_CTE

EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM order_items"

SNAPSHOT_UPSERT_SQL = """
WITH c AS (SELECT *, 0 AS src FROM shop_orders UNION ALL SELECT *, 1 AS src FROM order_revisions),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC, src DESC) AS k FROM c)
SELECT id, order_number, channel, customer_id, salesperson_id, location_id, status, subtotal,
       discount_amount, total, placed_at, created_at, updated_at
FROM r WHERE k = 1
"""

CATEGORY_TREE_SQL = f"""
WITH RECURSIVE {SALES_LINES_CTE},
own AS (SELECT category_id AS id, SUM(quantity) AS units FROM lines WHERE category_id IS NOT NULL GROUP BY 1),
valid AS (SELECT c.id, CASE WHEN p.id IS NOT NULL THEN c.parent_category_id END AS parent FROM categories c
          LEFT JOIN categories p ON p.id = c.parent_category_id),
up(id, anc, d) AS (SELECT id, id, 0 FROM valid
                   UNION ALL SELECT up.id, v.parent, up.d + 1 FROM up JOIN valid v ON v.id = up.anc
                   WHERE v.parent IS NOT NULL AND up.d < 64),
depth AS (SELECT id, MAX(d) AS depth, arg_max(anc, d) AS root_id FROM up GROUP BY id),
tree AS (SELECT up.anc AS id, COALESCE(SUM(own.units), 0) AS tree FROM up LEFT JOIN own ON own.id = up.id GROUP BY 1)
SELECT CAST(c.id AS INTEGER) AS category_id, CAST(depth.root_id AS INTEGER) AS root_id,
       CAST(depth.depth AS INTEGER) AS depth, CAST(COALESCE(own.units, 0) AS BIGINT) AS own_units,
       CAST(tree.tree AS BIGINT) AS tree_units
FROM categories c JOIN depth ON depth.id = c.id JOIN tree ON tree.id = c.id LEFT JOIN own ON own.id = c.id
"""

CATEGORY_TREE_SHARE_SQL = f"""
WITH t AS ({CATEGORY_TREE_SQL})
SELECT t.category_id, t.root_id, t.tree_units, r.tree_units AS root_units,
       CASE WHEN r.tree_units <> 0 THEN CAST(t.tree_units AS DOUBLE) / r.tree_units END AS share
FROM t JOIN t r ON r.category_id = t.root_id
"""
