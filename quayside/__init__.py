"""Retail order analytics on Apache Spark.

The package turns raw order exports into typed tables and answers the
questions a retail data team asks of them: data-quality profiles, elite
customer segments, calendar-corrected weekday averages, moving-average demand
forecasts and item-to-item recommendations.  Every capability is a plain
function from DataFrames to DataFrames built from Spark's own expressions, so
Catalyst can prune, push down and plan the work for any cluster size.

Layout:

* ``sources``   – readers: the retail tables, raw CSV exports, JDBC.
* ``sinks``     – writers: table replace/append, staged all-or-nothing publish.
* ``functions`` – column expressions: CSV cell parsing, type rules, dates,
  rounding and money text.
* ``operators`` – reusable relational steps: the sales-line join, grouped
  metrics, windows, exact quantiles, similarity, change-feed merges.
* ``plans``     – end-to-end analyses, each with a ``*_job(spark, folder)``
  entry point that reads the tables from ``folder``.
* ``streaming`` – Structured Streaming versions of the feed-driven jobs.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
