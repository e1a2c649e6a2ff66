import datetime as dt
import os
from decimal import Decimal

import pytest

from quayside.plans import sales_fact, sales_fact_sql
from quayside.session import shared_root
from quayside.sinks import staged
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_rows

ORDERS = "id bigint, customer_id bigint, channel string, status string, placed_at timestamp_ntz, total decimal(14,2)"
ITEMS = "id bigint, order_id bigint, product_variant_id bigint, quantity int, line_total decimal(14,2)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, scale):
    folder = os.path.join(data_root(), scale)
    sales = sales_fact.sales_fact_build_job(spark, folder)
    assert_same(sales, sales_fact_sql.SALES_FACT_SQL, folder)
    target = f"{shared_root(spark)}/{sales_fact.SALES_TABLES}"
    assert staged.read_published(spark, target, sales_fact.SALES).count() == sales.count()
    _, [(distinct,)] = duckdb_rows("SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)", folder)
    assert sales.count() + staged.read_published(spark, target, sales_fact.QUARANTINED).count() == distinct


def test_hand_made_lines(spark, tmp_path):
    money, day = Decimal, dt.datetime(2025, 5, 1, 23, 30)
    orders = spark.createDataFrame([(1, 7, "pos", "paid", day, money("10.00")), (2, None, None, "new", day, None), (3, 8, "pos", "paid", day, money("5.00"))], ORDERS)
    rows = [(1, 1, 1, 2, money("3.00")), (1, 1, 1, 2, money("3.00")), (2, 1, 2, None, money("1.00")), (3, 2, 1, 1, money("4.00")),
            (4, 3, 1, 1, money("0.00")), (5, 9, 1, 1, money("1.00")), (6, 1, 99, 1, money("6.00")), (7, 9, 3, 1, money("1.00")), (8, None, None, 1, None)]
    items = spark.createDataFrame(rows, ITEMS)
    variants = spark.createDataFrame([(1, 10), (2, 11), (3, 404)], "id bigint, product_id bigint")
    products = spark.createDataFrame([(10, "A", 1), (11, None, None)], "id bigint, name string, category_id int")
    target = f"{tmp_path}/sales"
    sales = sales_fact.build_sales_tables(spark, orders, items, variants, products, target)
    assert {r.line_id: (r.revenue, r.product_name, r.day) for r in sales.collect()} == {
        1: (7.5, "A", day.date()), 2: (2.5, None, day.date()), 3: (None, "A", day.date()), 4: (None, "A", day.date())}
    aside = {r.line_id: r.missing for r in staged.read_published(spark, target, sales_fact.QUARANTINED).collect()}
    assert aside == {5: "order_id", 6: "product_variant_id", 7: "order_id,product_id", 8: "order_id,product_variant_id"}
    again = sales_fact.build_sales_tables(spark, orders, items.union(items), variants, products, target)
    assert sorted(again.collect()) == sorted(sales.collect())


def test_lines_that_do_not_add_up_publish_nothing(spark, tmp_path, monkeypatch):
    empty = lambda schema: spark.createDataFrame([], schema)
    monkeypatch.setattr(sales_fact, "spread_revenue", lambda lines, orders: lines.limit(0))
    items = spark.createDataFrame([(1, 1, 1, 1, None)], ITEMS)
    orders = spark.createDataFrame([(1, 1, "pos", "paid", None, None)], ORDERS)
    variants, products = spark.createDataFrame([(1, 1)], "id bigint, product_id bigint"), spark.createDataFrame([(1, "A", 1)], "id bigint, name string, category_id int")
    with pytest.raises(RuntimeError, match="nothing published"):
        sales_fact.build_sales_tables(spark, orders, items, variants, products, f"{tmp_path}/sales")
    assert staged.latest_run(spark, f"{tmp_path}/sales") is None
    monkeypatch.undo()
    assert sales_fact.build_sales_tables(spark, empty(ORDERS), empty(ITEMS), variants, products, f"{tmp_path}/none").count() == 0
