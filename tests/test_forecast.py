import os

import pytest

from quayside.plans import forecast as FC
from quayside.plans import forecast_sql as FS
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (FC.agg_monthly_demand_job, FS.MONTHLY_DEMAND_SQL),
    (FC.window_lag_job, FS.WINDOW_LAG_SQL),
    (FC.window_trailing_mean_job, FS.TRAILING_MEAN_SQL),
    (FC.forecast_backtest_job, FS.BACKTEST_SQL),
    (FC.forecast_mae_job, FS.MAE_SQL),
    (FC.forecast_next_month_job, FS.NEXT_MONTH_SQL),
    (FC.sort_series_job, FS.SORT_SERIES_SQL),
    (FC.filter_date_range_job, FS.DATE_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_gap_months_and_mae(spark):
    import datetime as dt
    d = dt.date
    rows = [("a", d(2026, 1, 1), 10), ("a", d(2026, 2, 1), 20), ("a", d(2026, 3, 1), 30),
            ("a", d(2026, 5, 1), 70), ("a", d(2026, 6, 1), 40)]
    series = spark.createDataFrame(rows, "product_name string, month date, actual bigint")
    bt = FC.backtest(series, "2026-01-01", "2026-12-31").orderBy("month").collect()
    assert [r.forecast for r in bt] == [None, None, None, 20.0, 40.0]
    m = FC.mae(FC.backtest(series, "2026-01-01", "2026-12-31")).collect()[0]
    assert (m.months, m.errors, m.mae) == (5, 2, 25.0)


def test_null_inside_window_gives_null(spark):
    import datetime as dt
    d = dt.date
    rows = [("a", d(2025, 1, 1), 1), ("a", d(2025, 2, 1), None), ("a", d(2025, 3, 1), 3),
            ("a", d(2025, 4, 1), 4), ("a", d(2025, 5, 1), 5), ("a", d(2025, 6, 1), 6)]
    series = spark.createDataFrame(rows, "product_name string, month date, actual bigint")
    got = [r.forecast for r in FC.with_forecast(series).orderBy("month").collect()]
    assert got == [None, None, None, None, None, 4.0]


def test_learned_forecasters_cover_test_period(spark, sf0001):
    series = FC.demand(FC.RetailTables(spark, sf0001))
    test_rows = FC.in_period(series, FC.TEST_START, FC.TEST_END).count()
    seasonal = FC.seasonal_regression(series)
    assert seasonal.count() == test_rows
    trees = FC.tree_forecast(series, max_iter=5)
    assert trees.count() == test_rows
    assert trees.where("forecast < 0").count() == 0
