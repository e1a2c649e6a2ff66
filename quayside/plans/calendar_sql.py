"""DuckDB statements of what the calendar reports return; the tests compare each report with its statement."""

from quayside.plans.sql_common import WEEKDAY_LIST, mean_cents

_DAILY = """
WITH sel AS (SELECT * FROM shop_orders WHERE channel = 'pos'),
bounds AS (SELECT MIN(CAST(placed_at AS DATE)) AS first_day, MAX(CAST(placed_at AS DATE)) AS last_day FROM sel),
cal AS (SELECT CAST(d AS DATE) AS day
        FROM bounds, unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS t(d)
        WHERE first_day IS NOT NULL),
per_day AS (SELECT CAST(placed_at AS DATE) AS day, SUM(total) AS revenue, COUNT(*) AS n
            FROM sel GROUP BY 1),
daily AS (SELECT cal.day, CAST(COALESCE(per_day.revenue, 0) AS DECIMAL(38,2)) AS revenue,
                 COALESCE(per_day.n, 0) AS n
          FROM cal LEFT JOIN per_day USING (day)),
wk AS (SELECT isodow(day) AS iso, COUNT(*) AS days, COUNT(*) FILTER (WHERE n > 0) AS selling_days,
              CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
       FROM daily GROUP BY 1)
"""

DATE_BOUNDS_SQL = """
SELECT MIN(CAST(placed_at AS DATE)) AS first_day, MAX(CAST(placed_at AS DATE)) AS last_day
FROM shop_orders WHERE channel = 'pos'
"""

DATE_SPINE_SQL = """
WITH bounds AS (SELECT MIN(CAST(placed_at AS DATE)) AS f, MAX(CAST(placed_at AS DATE)) AS l FROM shop_orders)
SELECT CAST(d AS DATE) AS day
FROM bounds, unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE f IS NOT NULL
"""

DAILY_ZERO_FILL_SQL = _DAILY + "SELECT day, revenue FROM daily"

CALENDAR_LEFT_JOIN_SQL = _DAILY + """
SELECT cal.day, s.id AS order_id, s.total
FROM cal LEFT JOIN sel s ON cal.day = CAST(s.placed_at AS DATE)
"""

WEEKDAY_TRUE_AVERAGE_SQL = _DAILY + f"""
SELECT {WEEKDAY_LIST}[iso] AS weekday_name, CAST(days AS BIGINT) AS days, revenue,
       {mean_cents('revenue', 'days')} AS avg_daily_revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY {mean_cents('revenue', 'days')}, iso) AS INTEGER) AS rank_worst
FROM wk
"""

WEEKDAY_NAIVE_VS_TRUE_SQL = _DAILY + f"""
SELECT {WEEKDAY_LIST}[iso] AS weekday_name, CAST(selling_days AS BIGINT) AS selling_days,
       CAST(days AS BIGINT) AS calendar_days,
       CASE WHEN selling_days > 0 THEN {mean_cents('revenue', 'selling_days')} END AS naive_avg,
       {mean_cents('revenue', 'days')} AS true_avg
FROM wk
"""

WEEKDAY_BY_LOCATION_SQL = _DAILY + f""",
locs AS (SELECT DISTINCT location_id FROM sel WHERE location_id IS NOT NULL),
wdays AS (SELECT isodow(day) AS iso, COUNT(*) AS days FROM cal GROUP BY 1),
rev AS (SELECT location_id, isodow(CAST(placed_at AS DATE)) AS iso, SUM(total) AS revenue
        FROM sel WHERE location_id IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT l.location_id, w.iso, w.days,
                CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
         FROM locs l CROSS JOIN wdays w
         LEFT JOIN rev r ON r.location_id = l.location_id AND r.iso = w.iso)
SELECT location_id, {WEEKDAY_LIST}[iso] AS weekday_name, CAST(days AS BIGINT) AS days, revenue,
       {mean_cents('revenue', 'days')} AS avg_daily_revenue
FROM grid
"""

CHANNEL_ORDERS_SQL = "SELECT * FROM shop_orders WHERE channel = 'pos'"
