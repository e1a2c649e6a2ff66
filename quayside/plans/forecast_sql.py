"""DuckDB statements of what the forecasting reports return; the tests compare each report with its statement."""

from quayside.plans.sql_common import SALES_LINES_CTE, half_even

MONTHLY_DEMAND_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT product_name, CAST(date_trunc('month', placed_at) AS DATE) AS month,
       CAST(SUM(quantity) AS BIGINT) AS actual
FROM lines WHERE product_name IS NOT NULL GROUP BY 1, 2
"""

_FORECAST = f"""
WITH m AS ({MONTHLY_DEMAND_SQL}),
f AS (SELECT product_name, month, actual,
             CASE WHEN COUNT(actual) OVER w = 3 THEN {half_even('AVG(actual) OVER w')} END AS forecast
      FROM m WINDOW w AS (PARTITION BY product_name ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
bt AS (SELECT product_name, month, actual, forecast,
              {half_even('abs(actual - forecast)')} AS abs_error
       FROM f WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')
"""

WINDOW_LAG_SQL = f"""
WITH m AS ({MONTHLY_DEMAND_SQL})
SELECT product_name, month, actual,
       LAG(actual) OVER (PARTITION BY product_name ORDER BY month) AS previous
FROM m
"""

TRAILING_MEAN_SQL = _FORECAST + "SELECT product_name, month, actual, forecast FROM f"

BACKTEST_SQL = _FORECAST + "SELECT * FROM bt"

MAE_SQL = _FORECAST + f"""
SELECT product_name, COUNT(*) AS months, COUNT(abs_error) AS errors,
       {half_even('AVG(abs_error)')} AS mae
FROM bt GROUP BY product_name
"""

NEXT_MONTH_SQL = f"""
WITH m AS ({MONTHLY_DEMAND_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_name ORDER BY month DESC) AS k FROM m),
g AS (SELECT product_name, COUNT(*) AS n, COUNT(actual) AS v, AVG(actual) AS mean, MAX(month) AS last_month
      FROM r WHERE k <= 3 GROUP BY product_name)
SELECT product_name, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS month,
       CASE WHEN v = 3 THEN {half_even('mean')} END AS forecast
FROM g WHERE n = 3
"""

SORT_SERIES_SQL = f"""
WITH m AS ({MONTHLY_DEMAND_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month) AS INTEGER) AS position, month, actual
FROM m WHERE product_name = 'Bomba de Porão 1100'
"""

DATE_RANGE_SQL = """
SELECT * FROM shop_orders
WHERE CAST(placed_at AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
"""

# A movement's variant and quantity are its cells 2 and 5; only later cells hold commas.
REPLENISHMENT_SQL = f"""
WITH m AS ({MONTHLY_DEMAND_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_name ORDER BY month DESC) AS k FROM m),
g AS (SELECT product_name, CASE WHEN COUNT(actual) = 3 THEN {half_even('AVG(actual)')} END AS forecast
      FROM r WHERE k <= 3 GROUP BY product_name HAVING COUNT(*) = 3),
cells AS (SELECT string_split(line, ',') AS c FROM csv_lines WHERE file_name = 'stock_movements.csv' AND line_no > 1),
stock AS (SELECT p.name AS product_name, SUM(TRY_CAST(TRIM(c[5]) AS DECIMAL(18,3))) AS on_hand
          FROM cells JOIN product_variants v ON v.id = TRY_CAST(TRIM(c[2]) AS BIGINT) JOIN products p ON p.id = v.product_id GROUP BY 1)
SELECT product_name, CAST((SELECT MAX(month) FROM m) + INTERVAL 1 MONTH AS DATE) AS month, forecast, COALESCE(on_hand, 0) AS on_hand,
       CASE WHEN forecast IS NOT NULL THEN ROUND(GREATEST(forecast - CAST(COALESCE(on_hand, 0) AS DOUBLE), 0), 3) END AS to_buy
FROM g LEFT JOIN stock USING (product_name)
"""
