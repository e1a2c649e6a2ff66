"""DuckDB statements of the customer reports; the tests compare the reports with them."""

CUSTOMER_MASTER_SQL = """
WITH RECURSIVE c AS (
    SELECT id, created_at, updated_at, NULLIF(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS tax, legal_name, phone,
           NULLIF(LOWER(TRIM(email)), '') AS mail, NULLIF(LOWER(TRIM(legal_name)), '') AS name FROM customers),
keyed AS (SELECT id, tax AS k FROM c WHERE tax IS NOT NULL UNION ALL SELECT id, mail || chr(10) || name FROM c WHERE mail IS NOT NULL AND name IS NOT NULL),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM keyed x JOIN keyed y USING (k)),
reach(a, b) AS (SELECT id, id FROM c UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
person AS (SELECT a AS id, MIN(b) AS person_id FROM reach GROUP BY 1)
SELECT person_id, COUNT(*) AS members, MIN(created_at) AS first_created,
       FIRST(tax ORDER BY updated_at DESC NULLS LAST, id) FILTER (tax IS NOT NULL) AS tax_number,
       FIRST(legal_name ORDER BY updated_at DESC NULLS LAST, id) FILTER (name IS NOT NULL) AS legal_name,
       FIRST(mail ORDER BY updated_at DESC NULLS LAST, id) FILTER (mail IS NOT NULL) AS email,
       FIRST(phone ORDER BY updated_at DESC NULLS LAST, id) FILTER (TRIM(phone) <> '') AS phone
FROM c JOIN person USING (id) GROUP BY 1
"""

PURCHASE_SCORES_SQL = """
WITH c AS (SELECT customer_id, MAX(CAST(placed_at AS DATE)) AS last, COUNT(*) AS frequency, COALESCE(SUM(total), 0) AS monetary
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
w AS (SELECT *, COUNT(*) OVER () AS n, RANK() OVER (ORDER BY last) - 1 AS r, RANK() OVER (ORDER BY frequency) - 1 AS f, RANK() OVER (ORDER BY monetary) - 1 AS m FROM c)
SELECT customer_id, CAST((SELECT MAX(last) FROM c) - last AS INT) AS recency_days, frequency, monetary,
       CAST(1 + 5 * r // n AS INT) AS recency_score, CAST(1 + 5 * f // n AS INT) AS frequency_score, CAST(1 + 5 * m // n AS INT) AS monetary_score
FROM w
"""
