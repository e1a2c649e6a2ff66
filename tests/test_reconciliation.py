"""Finance and planning reports against their SQL statements and small hand-made tables."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from quayside.plans import (forecast, forecast_sql, reconciliation, reconciliation_sql, retention, retention_sql, segmentation)
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (retention.customer_retention_job, retention_sql.CUSTOMER_RETENTION_SQL),
    (reconciliation.revenue_restatement_job, reconciliation_sql.REVENUE_RESTATEMENT_SQL),
    (reconciliation.invoice_order_reconciliation_job, reconciliation_sql.INVOICE_RECONCILIATION_SQL),
    (forecast.replenishment_plan_job, forecast_sql.REPLENISHMENT_SQL),
]
ORDER = "id bigint, customer_id bigint, status string, total decimal(14,2), placed_at timestamp_ntz, updated_at timestamp_ntz"


def day(month, number=1, year=2025):
    return dt.datetime(year, month, number, 12)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_retention_keeps_empty_months(spark):
    rows = [(1, 1, "x", D(5), day(11, year=2024), None), (2, 1, "x", None, day(1), None), (3, 1, "x", D(2), day(1, 9), None),
            (4, 2, "x", D(7), day(1), None), (5, None, "x", D(9), day(3), None)]
    got = sorted(tuple(r) for r in retention.retention(spark.createDataFrame(rows, ORDER)).collect())
    first, second = dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    assert got == [(first, 0, 1, 1, 1.0, D(5)), (first, 1, 1, 0, 0.0, D(0)), (first, 2, 1, 1, 1.0, D(2)), (second, 0, 1, 1, 1.0, D(7))]
    assert retention.retention(spark.createDataFrame([], ORDER)).count() == 0


def test_restatement_names_the_cause(spark):
    reported = [(1, 1, "paid", D(10), day(1), day(1)), (2, 1, "paid", D(20), day(1), day(1)), (3, 1, "paid", None, day(2), day(2))]
    feed = [(1, 1, "canceled", D(10), day(1), day(3)), (2, 1, "returned", D(15), day(2), day(3)), (2, 1, "returned", D(15), day(2), day(3)),
            (4, 1, "paid", D(4), day(1), day(3)), (3, 1, "paid", D(99), day(1), day(1))]
    table = lambda rows: spark.createDataFrame(rows, ORDER)
    got = {r.month.month: tuple(map(int, tuple(r)[1:])) for r in reconciliation.restated_revenue(table(reported), table(feed)).collect()}
    # reported, late, correction, current, canceled, returned, net
    assert got == {1: (30, 4, -20, 14, 10, 0, 4), 2: (0, 0, 15, 15, 0, 15, 0)}
    same = reconciliation.restated_revenue(table(reported), table([])).collect()
    assert all(r.correction == r.late_revenue == 0 for r in same) and len(same) == 2


def test_invoice_outcomes(spark):
    orders = spark.createDataFrame([(i, 1, "paid", total, day(1), day(1)) for i, total in enumerate((D(10), D(10), D(10), None, D(0)), 1)], ORDER)
    bills = [(1, "authorized", D(4)), (1, "authorized", D(6)), (2, "authorized", D(9)), (3, "canceled", D(10)), (4, "authorized", D(1)), (5, "authorized", None),
             (9, "authorized", D(1)), (None, "authorized", D(1)), (None, "authorized", D(2))]
    invoices = spark.createDataFrame(bills, "order_id int, status string, total_amount decimal(18,2)")
    got = {r.order_id: (r.invoices, r.gap, r.outcome) for r in reconciliation.invoice_gaps(orders, invoices).collect()}
    assert got == {1: (2, D(0), "match"), 2: (1, D(-1), "mismatch"), 3: (0, None, "no_invoice"), 4: (1, None, "mismatch"), 5: (1, None, "mismatch"),
                   9: (1, None, "no_order"), None: (2, None, "no_order")}


def test_replenishment(spark):
    months = [dt.date(2025, month, 1) for month in range(1, 7)]
    series = [("A", m, 10) for m in months[:3]] + [("B", months[5], 1)] + [("C", m, 5 if m.month > 1 else None) for m in months[:3]] + [("D", m, 3) for m in months[:4]]
    stock = spark.createDataFrame([("A", D(4)), ("D", D(50)), ("E", D(1))], "product_name string, on_hand decimal(38,3)")
    found = forecast.replenishment(spark.createDataFrame(series, "product_name string, month date, actual bigint"), stock)
    july = dt.date(2025, 7, 1)
    assert sorted(map(tuple, found.collect())) == [("A", july, 10.0, D(4), 6.0), ("C", july, None, D(0), None), ("D", july, 3.0, D(50), 0.0)]


def test_category_without_known_quantity_ranks_first(spark):
    lines = spark.createDataFrame([(1, 1, 2, "two", 9), (2, 1, 1, "one", None), (3, 1, 3, "three", 9)],
                                  "line_id int, customer_id int, category_id int, category_name string, quantity int")
    assert [(r.rank, r.category_id) for r in segmentation.category_ranking(lines).orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]
