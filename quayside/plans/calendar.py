"""Calendar-corrected daily and weekday revenue.

A plain average over the days that had sales overstates a weekday's revenue
whenever some of its days had none.  These analyses build a calendar of
every day between the selected channel's first and last sale, give days
without sales a revenue of zero, and only then average.

Orders are pre-aggregated to one row per day (or per location and day)
before meeting the calendar, so the joins only ever see day-sized data,
however many orders there are.  The calendar bounds are a one-row aggregate
read as scalar subqueries, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.functions.dates import as_date, day_sequence, iso_weekday, weekday_name
from quayside.functions.numbers import decimal_mean
from quayside.operators.sales import channel_orders
from quayside.sources.tables import RetailTables

CHANNEL = "pos"


def date_bounds(df: DataFrame, column: str = "placed_at") -> DataFrame:
    """One row: earliest and latest date of ``column`` (both null when empty)."""
    return df.agg(F.min(as_date(column)).alias("first_day"), F.max(as_date(column)).alias("last_day"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Every day between the bounds, inclusive; no rows when they are null."""
    return bounds.select(F.explode(day_sequence(F.col("first_day"), F.col("last_day"))).alias("day"))


def daily_revenue(orders: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Revenue of the channel on every calendar day between its first and last
    sale, zero on days without sales, plus the day's order count."""
    sel = channel_orders(orders, channel)
    per_day = (sel.groupBy(as_date("placed_at").alias("day"))
                  .agg(F.sum("total").alias("revenue"), F.count("*").alias("orders")))
    days = calendar(date_bounds(sel))
    return (days.join(per_day, "day", "left")
                .select("day",
                        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


def calendar_orders(orders: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Every calendar day of the channel left-joined with that day's orders.

    Days without orders keep one row with null ``order_id`` and ``total``.
    The result is built without moving the orders: each order already lies
    on a calendar day (the calendar spans the channel's own first and last
    day), so the left join equals the orders with their day plus one null
    row for each calendar day that has none, found by an anti join between
    two day-sized tables.
    """
    sel = channel_orders(orders, channel)
    day_orders = (sel.select(as_date("placed_at").alias("day"), F.col("id").alias("order_id"), "total")
                     .where(F.col("day").isNotNull()))
    days = calendar(date_bounds(sel))
    empty = (days.join(day_orders.select("day").distinct(), "day", "left_anti")
                 .select("day", F.lit(None).cast("bigint").alias("order_id"),
                         F.lit(None).cast(sel.schema["total"].dataType).alias("total")))
    return day_orders.unionByName(empty)


def weekday_summary(daily: DataFrame) -> DataFrame:
    """Per ISO weekday: calendar days, selling days, revenue, true and naive means."""
    return (daily.groupBy(iso_weekday("day").alias("iso_weekday"))
                 .agg(F.count("*").alias("days"),
                      F.count_if(F.col("orders") > 0).alias("selling_days"),
                      F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
                 .withColumn("weekday_name", weekday_name("iso_weekday"))
                 .withColumn("avg_daily_revenue", decimal_mean(F.col("revenue"), F.col("days")))
                 .withColumn("naive_avg", decimal_mean(F.col("revenue"), F.col("selling_days"))))


def weekday_true_average(orders: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Mean daily revenue per weekday over the full calendar, worst first.

    ``rank_worst`` is 1 for the lowest mean; ties go to the lower ISO number.
    """
    s = weekday_summary(daily_revenue(orders, channel))
    worst = Window.orderBy(F.col("avg_daily_revenue").asc(), F.col("iso_weekday").asc())
    return (s.withColumn("rank_worst", F.row_number().over(worst).cast("int"))
             .select("weekday_name", "days", "revenue", "avg_daily_revenue", "rank_worst"))


def weekday_naive_vs_true(orders: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Per weekday: the mean over selling days next to the mean over all days."""
    s = weekday_summary(daily_revenue(orders, channel))
    return s.select("weekday_name", "selling_days", F.col("days").alias("calendar_days"),
                    "naive_avg", F.col("avg_daily_revenue").alias("true_avg"))


def weekday_average_by_location(orders: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Mean daily revenue per store location and weekday over one shared
    calendar, zero on days a store sold nothing.

    No location-by-day grid is built: a weekday's day count comes from the
    calendar (seven rows at most) and a location's weekday revenue from its
    orders, so the work stays proportional to the orders.
    """
    sel = channel_orders(orders, channel)
    weekday_days = (calendar(date_bounds(sel))
                    .groupBy(iso_weekday("day").alias("iso_weekday"))
                    .agg(F.count("*").alias("days")))
    located = sel.where(F.col("location_id").isNotNull())
    revenue = (located.groupBy("location_id", iso_weekday(as_date("placed_at")).alias("iso_weekday"))
                      .agg(F.sum("total").alias("revenue")))
    locations = (located.select("location_id").distinct()
                        .select("location_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("iso_weekday")))
    grid = locations.join(weekday_days, "iso_weekday")
    return (grid.join(revenue, ["location_id", "iso_weekday"], "left")
                .select("location_id",
                        weekday_name("iso_weekday").alias("weekday_name"),
                        F.col("days").cast("bigint").alias("days"),
                        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
                .withColumn("avg_daily_revenue", decimal_mean(F.col("revenue"), F.col("days"))))


# -- entry points ------------------------------------------------------------

def agg_date_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return date_bounds(channel_orders(RetailTables(spark, folder).orders, CHANNEL))


def date_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    return calendar(date_bounds(RetailTables(spark, folder).orders))


def agg_daily_zero_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue(RetailTables(spark, folder).orders, CHANNEL).select("day", "revenue")


def join_calendar_left_job(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_orders(RetailTables(spark, folder).orders, CHANNEL)


def weekday_true_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_true_average(RetailTables(spark, folder).orders, CHANNEL)


def weekday_naive_vs_true_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_naive_vs_true(RetailTables(spark, folder).orders, CHANNEL)


def weekday_average_by_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_average_by_location(RetailTables(spark, folder).orders, CHANNEL)


def filter_channel_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_orders(RetailTables(spark, folder).orders, CHANNEL)
