import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import orders as O
from quayside.plans import orders_sql as OS
from quayside.plans.segmentation import RetailTables
from quayside.operators.sales import sales_lines_of
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (O.order_items_exact_dedup_job, OS.EXACT_DEDUP_SQL),
    (O.order_snapshot_upsert_job, OS.SNAPSHOT_UPSERT_SQL),
    (O.category_tree_units_job, OS.CATEGORY_TREE_SQL),
    (O.category_tree_share_job, OS.CATEGORY_TREE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_upsert_laws(spark, sf001):
    t = RetailTables(spark, sf001)
    once = O.merge_order_feed(t.orders, t.revisions)
    twice = O.merge_order_feed(once, t.revisions)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ids = t.orders.select("id").union(t.revisions.select("id")).distinct().count()
    assert once.count() == ids


def test_upsert_ties_and_repeats(spark):
    import datetime as dt
    schema = "id bigint, status string, updated_at timestamp_ntz"
    ts = dt.datetime(2025, 1, 1)
    snap = spark.createDataFrame([(1, "old", ts), (2, "keep", ts)], schema)
    feed = spark.createDataFrame([(1, "new", ts), (1, "new", ts), (3, "insert", ts),
                                  (2, "stale", dt.datetime(2024, 1, 1))], schema)
    got = sorted((r.id, r.status) for r in O.merge_order_feed(snap, feed).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "insert")]


def test_tree_with_deep_chain_and_dangling_parent(spark):
    cats = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, None)], "id int, parent_category_id int")
    lines = spark.createDataFrame([(5, 10), (3, 1), (6, 4), (None, 100), (2, None)],
                                  "category_id int, quantity int")
    got = {r.category_id: tuple(r)[1:] for r in O.category_tree_units(lines, cats).collect()}
    assert got == {1: (1, 0, 0, 11), 2: (1, 1, 0, 11), 3: (1, 2, 1, 11), 4: (1, 3, 0, 10),
                   5: (1, 4, 10, 10), 6: (6, 0, 4, 4), 7: (7, 0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_buyers_within_bounds(spark, scale):
    folder = os.path.join(data_root(), scale)
    lines = sales_lines_of(RetailTables(spark, folder))
    exact = {r.category_id: r.n for r in lines.where(F.col("category_id").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("category_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.category_id: r.buyers for r in O.approx_distinct_buyers_per_category_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n
