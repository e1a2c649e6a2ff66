"""DuckDB statement of the treated order totals; the tests compare the report with it."""

TREATED_TOTALS_SQL = """
WITH o AS (SELECT id AS order_id, LOWER(TRIM(channel)) AS channel, total, CAST(total AS DOUBLE) AS t FROM shop_orders WHERE total IS NOT NULL),
q AS (SELECT channel, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3 FROM o GROUP BY 1),
f AS (SELECT channel, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT order_id, o.channel, total, lower_fence, upper_fence, t < lower_fence OR t > upper_fence AS is_outlier, LEAST(GREATEST(t, lower_fence), upper_fence) AS treated_total
FROM o JOIN f ON o.channel IS NOT DISTINCT FROM f.channel
"""
