"""DuckDB statements of what the data-quality reports return; the tests compare each report with its statement."""

DUPLICATE_TAX_IDS_SQL = """
WITH k AS (SELECT upper(regexp_replace(tax_id, '[^0-9A-Za-z]', '', 'g')) AS tax_key, id AS customer_id
           FROM customers),
s AS (SELECT tax_key, COUNT(*) AS customers FROM k WHERE tax_key IS NOT NULL AND tax_key <> ''
      GROUP BY 1 HAVING COUNT(*) > 1)
SELECT k.tax_key, k.customer_id, CAST(s.customers AS BIGINT) AS customers FROM k JOIN s USING (tax_key)
"""

CHANNEL_SPELLING_SQL = """
SELECT channel, lower(trim(channel)) AS channel_normalized, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM shop_orders GROUP BY channel
"""

LATE_CREATED_SQL = """
SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, channel, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE created_at > placed_at + INTERVAL 7 DAY) AS BIGINT) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE created_at > placed_at + INTERVAL 7 DAY) AS DOUBLE) / COUNT(*) AS late_share
FROM shop_orders GROUP BY 1, 2
"""

VALUE_BY_PERSON_SQL = """
WITH pc AS (SELECT customer_id, SUM(total) AS revenue, COUNT(DISTINCT id) AS frequency
            FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
k AS (SELECT id AS customer_id,
             CASE WHEN upper(regexp_replace(tax_id, '[^0-9A-Za-z]', '', 'g')) <> ''
                  THEN 'tax:' || upper(regexp_replace(tax_id, '[^0-9A-Za-z]', '', 'g'))
                  ELSE 'id:' || CAST(id AS VARCHAR) END AS person_key
      FROM customers)
SELECT person_key, CAST(COUNT(*) AS BIGINT) AS customers, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(frequency) AS BIGINT) AS frequency,
       CAST(SUM(revenue) AS DOUBLE) / SUM(frequency) AS avg_ticket
FROM pc JOIN k USING (customer_id) GROUP BY person_key
"""

ELITE_BY_PERSON_SQL = f"""
WITH v AS ({VALUE_BY_PERSON_SQL}),
k AS (SELECT id AS customer_id,
             CASE WHEN upper(regexp_replace(tax_id, '[^0-9A-Za-z]', '', 'g')) <> ''
                  THEN 'tax:' || upper(regexp_replace(tax_id, '[^0-9A-Za-z]', '', 'g'))
                  ELSE 'id:' || CAST(id AS VARCHAR) END AS person_key
      FROM customers),
lines AS (SELECT o.customer_id, p.category_id
          FROM order_items oi JOIN shop_orders o ON oi.order_id = o.id
          JOIN product_variants pv ON oi.product_variant_id = pv.id JOIN products p ON pv.product_id = p.id
          WHERE o.customer_id IS NOT NULL),
b AS (SELECT k.person_key, CAST(COUNT(DISTINCT l.category_id) AS BIGINT) AS categories
      FROM lines l JOIN k USING (customer_id) GROUP BY 1),
top AS (SELECT v.person_key, v.customers, v.avg_ticket, b.categories FROM v JOIN b USING (person_key)
        WHERE b.categories >= 13 ORDER BY v.avg_ticket DESC NULLS FIRST, v.person_key LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_ticket DESC NULLS FIRST, person_key) AS INTEGER) AS rank,
       person_key, customers, avg_ticket, categories
FROM top
"""
