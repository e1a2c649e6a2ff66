"""Customer, product and order reports against their SQL statements and small hand-made tables."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

from quayside.operators import components, ranks
from quayside.plans import (customers, customers_sql, order_history, order_history_sql, outliers, outliers_sql, product_sales, product_sales_sql,
                            receivables, receivables_sql)
from quayside.plans.orders import merge_order_feed
from quayside.session import fresh_folder, shared_root
from quayside.sinks import staged
from quayside.sources.tables import RetailTables
from quayside.streaming import unpaid_orders
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (product_sales.net_sales_by_product_job, product_sales_sql.NET_SALES_SQL),
    (product_sales.product_profitability_job, product_sales_sql.PROFITABILITY_SQL),
    (receivables.receivables_aging_job, receivables_sql.RECEIVABLES_SQL),
    (customers.customer_master_build_job, customers_sql.CUSTOMER_MASTER_SQL),
    (customers.customer_rfm_scores_job, customers_sql.PURCHASE_SCORES_SQL),
    (order_history.order_history_build_job, order_history_sql.ORDER_HISTORY_SQL),
    (outliers.order_outlier_treatment_job, outliers_sql.TREATED_TOTALS_SQL),
]


def at(day, hour=12):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day - 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_groups_of_links(spark):
    rng = random.Random(5)
    chain = list(range(60))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    root = {node: node for pair in pairs for node in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    links = spark.createDataFrame([(max(p), min(p)) for p in pairs if p[0] != p[1]], "a int, b int")
    assert {r.node: r.root for r in components.groups(links).collect()} == {n: r for n, r in root.items() if n != r}
    assert components.groups(links.limit(0)).count() == 0


# All names, addresses and numbers below are made up for the test.
PEOPLE = [
    (1, "123.456", "Ana", "a@x", None, at(1)), (2, "123456", "Ana Lima", "b@x", "11", at(3)), (3, None, " ana LIMA", "B@x ", " ", at(4)),
    (4, "---", "Rui", None, "22", None), (5, "", "Rui", None, None, at(1)), (6, " ", " ", "c@x", None, at(1)), (7, None, " ", "c@x", None, at(1)),
    (8, "9", "Eva", "e@x", "33", at(5)), (9, "9", "Eva B", "f@x", "44", at(5)), (10, "9", "Eva C", None, "55", None),
]
CUSTOMER = "id bigint, tax_id string, legal_name string, email string, phone string, updated_at timestamp_ntz"


def test_customer_master(spark):
    table = spark.createDataFrame(PEOPLE, CUSTOMER).selectExpr("*", "updated_at AS created_at")
    target = fresh_folder(spark, "master-test")
    got = {r.person_id: (r.members, r.tax_number, r.legal_name, r.email, r.phone) for r in customers.build_customer_master(spark, table, target).collect()}
    assert got == {1: (3, "123456", " ana LIMA", "b@x", "11"), 4: (1, None, "Rui", None, "22"), 5: (1, None, "Rui", None, None), 6: (1, None, None, "c@x", None),
                   7: (1, None, None, "c@x", None), 8: (3, "9", "Eva", "e@x", "33")}
    members = staged.read_published(spark, target, customers.MEMBERS)
    assert {r.customer_id for r in members.where("person_id = 1").collect()} == {1, 2, 3} and members.count() == len(PEOPLE)
    assert customers.build_customer_master(spark, table.limit(0), target).count() == 0


ORDER = ("id bigint, customer_id bigint, channel string, status string, subtotal decimal(14,2), discount_amount decimal(14,2), total decimal(14,2), "
         "placed_at timestamp_ntz, updated_at timestamp_ntz")


def orders(spark, *rows):
    """Orders from (id, customer, channel, status, total, day placed, day updated)."""
    return spark.createDataFrame([(i, c, ch, s, D(0), D(0), t, at(p), at(u)) for i, c, ch, s, t, p, u in rows], ORDER)


def test_scores_of_ties(spark):
    table = orders(spark, *((i, i % 10 if i < 50 else None, "pos", "paid", D(5), 1 + i % 10 // 5, 1) for i in range(60)))
    got = {r.customer_id: tuple(r)[1:] for r in customers.purchase_scores(table).collect()}
    assert got == {c: (0 if c > 4 else 1, 5, D(25), 3 if c > 4 else 1, 1, 1) for c in range(10)}
    assert customers.purchase_scores(table.limit(0)).count() == 0


def test_ranks_against_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 1, 1, 1, rng.randrange(-50, 50)])) for _ in range(500)]
    got = {(r.g, r.v): (r.times, r.below, r.size) for r in ranks.value_ranks(spark.createDataFrame(rows, "g string, v int"), "g", "v").collect()}
    values = lambda g: [v for h, v in rows if h == g and v is not None]
    assert got == {(g, v): (values(g).count(v), sum(w < v for w in values(g)), len(values(g))) for g, v in set(rows) if v is not None}


def test_history(spark):
    snapshot = orders(spark, (1, 1, "pos", "new", D(1), 1, 1), (2, 1, "pos", "new", D(1), 1, 5))
    feed = orders(spark, (1, 1, "pos", "paid", D(1), 1, 3), (1, 1, "pos", "paid", D(1), 1, 3), (1, 1, "pos", "paid", D(1), 1, 4), (2, 1, "pos", "fed", D(1), 1, 5),
                  (2, 1, "pos", "old", D(1), 1, 2), (3, None, None, "new", None, 1, 6))
    history = order_history.order_versions(snapshot, feed)
    got = sorted((r.order_id, r.version, r.status, r.valid_from, r.valid_to, r.is_current) for r in history.collect())
    assert got == [(1, 1, "new", at(1), at(3), False), (1, 2, "paid", at(3), at(4), False), (1, 3, "paid", at(4), None, True),
                   (2, 1, "old", at(2), at(5), False), (2, 2, "fed", at(5), None, True), (3, 1, "new", at(6), None, True)]
    assert sorted((r.order_id, r.version) for r in order_history.as_of(history, at(3)).collect()) == [(1, 2), (2, 1)]


def test_current_versions_are_the_merged_orders(spark, sf001):
    t = RetailTables(spark, sf001)
    current = order_history.order_versions(t.orders, t.revisions).where("is_current").select("order_id", "valid_from", "status", "total")
    merged = merge_order_feed(t.orders, t.revisions).select("id", "updated_at", "status", "total")
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_receivables(spark):
    table = orders(spark, (1, 1, "pos", "paid", D(10), 100, 1), (2, 1, "pos", "paid", D(20), 70, 1), (3, 1, "pos", "paid", D(30), 69, 1), (4, 1, "pos", "paid", D(40), 9, 1),
                   (5, 1, "pos", "paid", D(5), 1, 1), (6, 2, "pos", "paid", D(5), 1, 1), (7, 3, "pos", "canceled", D(5), 200, 1), (8, 3, "pos", "paid", None, 200, 1),
                   (9, None, "pos", "paid", D(7), 100, 1))
    paid = [(1, 1, "approved", D(4)), (1, 1, "approved", D(4)), (2, 1, "declined", D(6)), (3, 5, "approved", D(9)), (4, 6, "approved", D(2)), (5, 6, "approved", D(3)),
            (6, None, "approved", D(1)), (7, 9, "approved", None)]
    balances = receivables.order_balances(table, spark.createDataFrame(paid, "id bigint, order_id bigint, status string, amount decimal(14,2)"))
    got = {r.customer_id: tuple(map(int, tuple(r)[1:])) for r in receivables.aging(balances).collect()}
    # open orders, owed, to 30 days, to 60, to 90, older, overpaid
    assert got == {1: (4, 96, 26, 30, 0, 40, 4), None: (1, 7, 7, 0, 0, 0, 0)}


def test_balances_are_published(spark, sf001):
    receivables.receivables_aging_job(spark, sf001)
    stored = staged.read_published(spark, f"{shared_root(spark)}/{receivables.RECEIVABLES}", receivables.BALANCES)
    assert stored.where("balance <> total - paid").isEmpty() and not stored.isEmpty()


SALE = "line_id bigint, product_id bigint, product_name string, product_variant_id bigint, day date, quantity int, revenue double"


def test_line_returned_in_parts_is_sold_once(spark):
    sales = spark.createDataFrame([(1, 1, "A", 1, at(1).date(), 5, 50.0), (2, 1, "A", 1, at(2).date(), None, None), (3, 2, None, 1, at(40).date(), 1, 3.0)], SALE)
    returns = spark.createDataFrame([(1, "completed"), (2, "open"), (3, "completed")], "id bigint, status string")
    parts = [(1, 1, D(1), D(10)), (3, 1, D(2), None), (2, 1, D(1), D(10)), (3, 99, D(1), D(1)), (3, None, D(1), D(1)), (1, 3, D(4), D(1))]
    items = spark.createDataFrame(parts, "return_id bigint, order_item_id bigint, quantity decimal(12,3), unit_refund_amount decimal(12,2)")
    got = {r.product_name: tuple(r)[2:] for r in product_sales.net_sales(sales, product_sales.returned_lines(returns, items)).collect()}
    assert got == {"A": (5, D(3), D(2), 50.0, 10.0, 40.0), None: (1, D(4), D(-3), 3.0, 4.0, -1.0)}


def test_classes_and_unknown_costs(spark):
    variants = spark.createDataFrame([(1, D(2)), (2, None)], "id bigint, cost_price decimal(12,2)")
    rows = [(1, 1, 80.0, 10), (2, 1, 10.0, 1), (3, 2, 5.0, 1), (4, 1, 5.0, None), (1, 2, 0.0, 1), (5, 1, None, 7)]
    sales = lambda sign: spark.createDataFrame([(i, p, f"P{p}", v, at(1).date(), q, r and sign * r) for i, (p, v, r, q) in enumerate(rows)], SALE)
    got = {r.product_id: tuple(r)[2:] for r in product_sales.profitability(sales(1), variants).collect()}
    assert got == {1: (80.0, 0.0, 20.0, 60.0, 0.75, "A"), 2: (10.0, 0.0, 2.0, 8.0, 0.8, "B"), 3: (5.0, 5.0, 0.0, 0.0, None, "B"), 4: (5.0, 5.0, 0.0, 0.0, None, "C"),
                   5: (0.0, 0.0, 0.0, 0.0, None, "C")}
    assert {r.abc_class for r in product_sales.profitability(sales(-1), variants).collect()} == {None}


def test_channels_have_their_own_fences(spark):
    totals = [("POS", 1), ("pos ", 2), ("pos", 3), ("pos", 4), ("pos", 100), (None, 7), ("online", 1000), ("online", None)]
    table = orders(spark, *((i, 1, channel, "paid", total if total is None else D(total), 1, 1) for i, (channel, total) in enumerate(totals)))
    got = {r.order_id: tuple(r)[1:] for r in outliers.treated_totals(table).collect()}
    assert got[4] == ("pos", D(100), -1.0, 7.0, True, 7.0) and got[0] == ("pos", D(1), -1.0, 7.0, False, 1.0)
    assert got[5] == (None, D(7), 7.0, 7.0, False, 7.0) and got[6][-1] == 1000.0 and len(got) == 7


PAYMENT = "id bigint, order_id bigint, status string, paid_at timestamp_ntz"


def test_late_payment_withdraws_a_reported_order(spark):
    work = fresh_folder(spark, "unpaid-test")
    first = [(1, 1, "pos", "paid", D(1), 1, 1), (2, 1, "pos", "paid", D(2), 1, 1), (3, 1, "pos", "canceled", D(3), 1, 1), (4, None, "pos", "paid", None, 5, 1)]
    waves = [(first, [(1, 5, "approved", at(6)), (2, 2, "approved", at(4, 13)), (3, 1, "declined", at(1))]),
             ([(5, 1, "pos", "paid", D(5), 5, 1), (6, 1, "pos", "paid", D(6), 8, 1)], [(4, 1, "approved", at(4)), (4, 1, "approved", at(4)), (5, None, "approved", at(1))])]
    expected = [{1: None, 2: at(4, 13)}, {2: at(4, 13), 4: None}]
    for i, (new, paid) in enumerate(waves):
        table, money = orders(spark, *new), spark.createDataFrame(paid, PAYMENT)
        table.write.parquet(f"{work}/orders/{i}")
        money.write.parquet(f"{work}/payments/{i}")
        unpaid_orders.start(spark, f"{work}/orders/*", table.schema, f"{work}/payments/*", money.schema, f"{work}/out", f"{work}/checkpoint",
                            available_now=True).awaitTermination()
        assert {r.order_id: r.first_paid_at for r in unpaid_orders.results(spark, f"{work}/out").collect()} == expected[i]
    assert unpaid_orders.results(spark, f"{work}/nothing").count() == 0
