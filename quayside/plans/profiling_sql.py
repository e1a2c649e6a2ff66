"""DuckDB statements of what the order profiles return; the tests compare each report with its statement."""

from quayside.plans.sql_common import WEEKDAY_LIST, mean_cents

EDA_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows, MIN(created_at) AS first_created_at,
       MAX(created_at) AS last_created_at, MIN(total) AS min_total, MAX(total) AS max_total,
       CASE WHEN COUNT(total) > 0 THEN {mean_cents('SUM(total)', 'COUNT(total)')} END AS mean_total
FROM shop_orders
"""

_COLUMNS = ["id", "order_number", "channel", "customer_id", "salesperson_id", "location_id", "status",
            "subtotal", "discount_amount", "total", "placed_at", "created_at", "updated_at"]

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"CAST(COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls FROM shop_orders"
    for i, c in enumerate(_COLUMNS))

SHAPE_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS row_count, 13 AS column_count FROM shop_orders"

DESCRIBE_SQL = """
SELECT CAST(COUNT(t) AS BIGINT) AS count, AVG(t) AS mean, STDDEV_SAMP(t) AS std, MIN(t) AS min,
       quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3,
       MAX(t) AS max
FROM (SELECT CAST(total AS DOUBLE) AS t FROM shop_orders)
"""

INTEGRITY_SQL = """
SELECT 'id_null' AS check_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'customer_id_null', CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'created_at_null', CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'total_null', CAST(COUNT(*) FILTER (WHERE total IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'total_negative', CAST(COUNT(*) FILTER (WHERE total < 0) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'total_mismatch', CAST(COUNT(*) FILTER (WHERE total <> subtotal - discount_amount) AS BIGINT)
          FROM shop_orders
"""

SPREAD_SQL = """
SELECT AVG(t) AS mean, quantile_cont(t, 0.5) AS median, MAX(t) AS max,
       MAX(t) - AVG(t) AS max_minus_mean,
       CASE WHEN AVG(t) <> 0 THEN MAX(t) / AVG(t) END AS max_over_mean
FROM (SELECT CAST(total AS DOUBLE) AS t FROM shop_orders)
"""

HEAD_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position, *
FROM (SELECT * FROM shop_orders ORDER BY id LIMIT 5)
"""

MONEY_TEXT_SQL = "SELECT id, 'R$ ' || printf('%.2f', total) AS total_text FROM shop_orders"

ROUND_ABS_SQL = """
SELECT id, CAST(ROUND(abs(total - (subtotal - discount_amount)), 2) AS DECIMAL(16,2)) AS gap FROM shop_orders
"""

TRUNC_MONTH_SQL = "SELECT id, CAST(date_trunc('month', placed_at) AS DATE) AS month FROM shop_orders"

ISO_WEEKDAY_SQL = f"""
SELECT id, CAST(isodow(placed_at) AS INTEGER) AS iso_weekday, {WEEKDAY_LIST}[isodow(placed_at)] AS weekday_name
FROM shop_orders
"""

MONTHLY_CHANNEL_SQL = """
SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, channel, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM shop_orders GROUP BY 1, 2
"""
