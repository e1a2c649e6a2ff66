"""Demand forecasting per product name.

Monthly demand is the units sold per exact product name and month; months
without sales have no row, and products sharing a name are pooled.  The
baseline forecast for a month is the mean of the three preceding rows of
that name (rows, not calendar months), rounded half to even to cents, so a
gap in sales makes the window reach further back.  The backtest computes the
forecast over the whole series first and cuts the test period afterwards, so
earlier test months feed later forecasts exactly as they would in use.

Two learned successors are offered as well: a per-name seasonal regression
and a global gradient-boosted tree model on lagged and calendar features.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.functions.numbers import round_half_even
from quayside.operators.metrics import monthly_demand
from quayside.operators.sales import placed_between, sales_lines_of
from quayside.operators.windows import position_in_series, previous_value, trailing_mean
from quayside.plans.ingest import load_file
from quayside.sources.tables import RetailTables

WINDOW = 3
TEST_START = "2026-01-01"
TEST_END = "2026-03-31"
SERIES_PRODUCT = "Bomba de Porão 1100"


def demand(tables: RetailTables) -> DataFrame:
    """Monthly demand of every product name."""
    return monthly_demand(sales_lines_of(tables))


def with_forecast(series: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add the trailing-mean ``forecast`` to a ``(product_name, month, actual)`` series."""
    return series.withColumn("forecast", trailing_mean("product_name", "month", "actual", window))


def in_period(df: DataFrame, start: str, end: str, column: str = "month") -> DataFrame:
    """Rows whose ``column`` date lies in ``[start, end]``."""
    return df.where(F.col(column).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def backtest(series: DataFrame, start: str = TEST_START, end: str = TEST_END,
             window: int = WINDOW) -> DataFrame:
    """One-step-ahead forecasts and absolute errors over the test period."""
    f = in_period(with_forecast(series, window), start, end)
    err = round_half_even(F.abs(F.col("actual").cast("double") - F.col("forecast")), 2)
    return f.select("product_name", "month", "actual", "forecast", err.alias("abs_error"))


def mae(backtested: DataFrame) -> DataFrame:
    """Mean of the rounded absolute errors per name, rounded again; months
    in the period and months with an error are reported alongside."""
    return (backtested.groupBy("product_name")
                      .agg(F.count("*").alias("months"),
                           F.count("abs_error").alias("errors"),
                           F.avg("abs_error").alias("mean_error"))
                      .select("product_name", "months", "errors",
                              round_half_even(F.col("mean_error"), 2).alias("mae")))


def last_rows(series: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per name: how many of its last ``window`` rows there are, how many have a value, their mean and the last month."""
    last = Window.partitionBy("product_name").orderBy(F.col("month").desc())
    tail = series.withColumn("from_end", F.row_number().over(last)).where(F.col("from_end") <= window)
    return tail.groupBy("product_name").agg(F.count("*").alias("rows"), F.count("actual").alias("values"),
                                            F.avg("actual").alias("mean"), F.max("month").alias("last_month"))


def next_month(series: DataFrame, window: int = WINDOW) -> DataFrame:
    """Forecast for the month after each name's last month with sales, from
    its last ``window`` rows; names with fewer rows get none."""
    return (last_rows(series, window)
                .where(F.col("rows") == F.lit(window))
                .select("product_name",
                        F.add_months(F.col("last_month"), 1).alias("month"),
                        F.when(F.col("values") == F.lit(window),
                               round_half_even(F.col("mean"), 2)).alias("forecast")))


def series_of(series: DataFrame, product_name: str) -> DataFrame:
    """One name's monthly series in month order with an explicit position."""
    one = series.where(F.col("product_name") == F.lit(product_name))
    return one.select(position_in_series("product_name", "month").alias("position"), "month", "actual")


# -- learned forecasters ----------------------------------------------------

_SEASONAL_SCHEMA = "product_name string, month date, actual bigint, forecast double"


def _seasonal_fit(pdf):
    """Least-squares fit of ``actual ~ trend + month-of-year dummies`` on the
    training rows of one name; predicts the test rows.  Runs per name on at
    most one row per month."""
    import numpy as np
    import pandas as pd
    pdf = pdf.sort_values("month")
    months = pd.to_datetime(pdf["month"])
    t = (months.dt.year * 12 + months.dt.month).to_numpy(dtype=float)
    moy = months.dt.month.to_numpy()
    train = pdf["is_train"].to_numpy(dtype=bool) & pdf["actual"].notna().to_numpy()
    X = np.column_stack([np.ones(len(pdf)), t - t.min()] +
                        [(moy == m).astype(float) for m in range(2, 13)])
    out = pdf[~pdf["is_train"].to_numpy(dtype=bool)][["product_name", "month", "actual"]].copy()
    if train.sum() >= 3 and len(out):
        coef, *_ = np.linalg.lstsq(X[train], pdf["actual"].to_numpy(dtype=float)[train], rcond=None)
        pred = X[~pdf["is_train"].to_numpy(dtype=bool)] @ coef
        out["forecast"] = np.round(np.maximum(pred, 0.0), 2)
    else:
        out["forecast"] = np.nan
    out["actual"] = out["actual"].astype("Int64")
    return out[["product_name", "month", "actual", "forecast"]]


def seasonal_regression(series: DataFrame, start: str = TEST_START, end: str = TEST_END) -> DataFrame:
    """Per-name seasonal regression forecast for the test period.

    Each name is fitted on its months before ``start`` with a linear trend and
    month-of-year indicators (minimum-norm least squares, so short histories
    still fit), then predicts its months in the period.  Groups are one
    name's monthly series, bounded by the number of months; names are
    hash-partitioned over the cluster's cores so the fits run in parallel.
    """
    cores = series.sparkSession.sparkContext.defaultParallelism
    s = (series.where(F.col("month") <= F.to_date(F.lit(end)))
               .withColumn("is_train", F.col("month") < F.to_date(F.lit(start)))
               .repartition(cores, "product_name"))
    return s.groupBy("product_name").applyInPandas(_seasonal_fit, _SEASONAL_SCHEMA)


def lag_features(series: DataFrame, lags: int = 3) -> DataFrame:
    """Lagged demand, trailing mean and calendar features per name and month."""
    w = Window.partitionBy("product_name").orderBy("month")
    out = series
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag{k}", F.coalesce(F.lag("actual", k).over(w), F.lit(0)).cast("double"))
    return (out.withColumn("mean3", trailing_mean("product_name", "month", "actual", 3))
               .withColumn("mean3", F.coalesce(F.col("mean3"), F.lit(0.0)))
               .withColumn("month_of_year", F.month("month").cast("double"))
               .withColumn("age", F.row_number().over(w).cast("double")))


def tree_forecast(series: DataFrame, start: str = TEST_START, end: str = TEST_END,
                  max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Gradient-boosted trees on lagged and calendar features.

    One global model is trained with Spark MLlib on every name's months before
    ``start`` and scores the months of the test period; training is
    distributed across the cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    feats = lag_features(series.where(F.col("actual").isNotNull()))
    cols = ["lag1", "lag2", "lag3", "mean3", "month_of_year", "age"]
    train = feats.where(F.col("month") < F.to_date(F.lit(start))) \
                 .withColumn("label", F.col("actual").cast("double"))
    test = in_period(feats, start, end)
    model = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                             GBTRegressor(maxIter=max_iter, maxDepth=4, seed=seed)]).fit(train)
    scored = model.transform(test)
    return scored.select("product_name", "month", "actual",
                         F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("forecast"))


def stock_on_hand(movements: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """``(product_name, on_hand)``: the sum of all stock movements of a name's variants.

    Movements of unknown variants or products don't count, and null quantities add nothing.
    """
    per_variant = movements.groupBy(F.col("product_variant_id").cast("bigint").alias("variant_id")).agg(F.sum("quantity").alias("quantity"))
    names = variants.select(F.col("id").alias("variant_id"), "product_id").join(
        products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
    return per_variant.join(names, "variant_id").groupBy("product_name").agg(F.sum("quantity").cast("decimal(38,3)").alias("on_hand"))


def replenishment(series: DataFrame, stock: DataFrame, window: int = WINDOW) -> DataFrame:
    """Units to buy per name: the forecast less the stock, at least 0.

    ``month`` is the month after the last one with sales of any name.  Names with fewer
    than ``window`` months with sales are left out; an unknown quantity among the last
    ones makes forecast and order unknown.
    """
    latest = F.max("last_month").over(Window.partitionBy())  # one row per name of the catalog
    wanted = last_rows(series, window).withColumn("month", F.add_months(latest, 1)).where(F.col("rows") == window)
    forecast = F.when(F.col("values") == window, round_half_even(F.col("mean"), 2))
    on_hand = F.coalesce("on_hand", F.lit(0).cast("decimal(38,3)"))
    return wanted.join(stock, "product_name", "left").select(
        "product_name", "month", forecast.alias("forecast"), on_hand.alias("on_hand"),
        F.when(forecast.isNotNull(), F.round(F.greatest(forecast - on_hand.cast("double"), F.lit(0.0)), 3)).alias("to_buy"))


# -- entry points ------------------------------------------------------------

def agg_monthly_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand(RetailTables(spark, folder))


def window_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    return previous_value(demand(RetailTables(spark, folder)), "product_name", "month", "actual")


def window_trailing_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return with_forecast(demand(RetailTables(spark, folder)))


def forecast_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return backtest(demand(RetailTables(spark, folder)))


def forecast_mae_job(spark: SparkSession, folder: str) -> DataFrame:
    return mae(backtest(demand(RetailTables(spark, folder))))


def forecast_next_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return next_month(demand(RetailTables(spark, folder)))


def sort_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_of(demand(RetailTables(spark, folder)), SERIES_PRODUCT)


def seasonal_demand_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_regression(demand(RetailTables(spark, folder)))


def tree_demand_forecaster_job(spark: SparkSession, folder: str) -> DataFrame:
    return tree_forecast(demand(RetailTables(spark, folder)))


def filter_date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return placed_between(RetailTables(spark, folder).orders, TEST_START, TEST_END)


def replenishment_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    movements = load_file(t.csv_lines, "stock_movements.csv")
    return replenishment(demand(t), stock_on_hand(movements, t.variants, t.products))
