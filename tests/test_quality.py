import os

import pytest

from quayside.plans import quality as Q
from quayside.plans import quality_sql as QS
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (Q.customer_duplicate_tax_ids_job, QS.DUPLICATE_TAX_IDS_SQL),
    (Q.channel_spelling_report_job, QS.CHANNEL_SPELLING_SQL),
    (Q.late_created_orders_job, QS.LATE_CREATED_SQL),
    (Q.customer_value_by_person_job, QS.VALUE_BY_PERSON_SQL),
    (Q.elite_by_person_job, QS.ELITE_BY_PERSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_tax_id_punctuation(spark):
    # Made-up tax ids for the test.
    rows = [(1, "123.456.789-00"), (2, "12345678900"), (3, None), (4, "999"), (5, " ")]
    df = spark.createDataFrame(rows, "id bigint, tax_id string")
    got = sorted(tuple(r) for r in Q.duplicate_tax_ids(df).collect())
    assert got == [("12345678900", 1, 2), ("12345678900", 2, 2)]


def test_elite_by_person_merges_ids(spark):
    import datetime as dt
    import decimal
    ts = dt.datetime(2025, 1, 1)
    # Made-up customers: ids 1 and 2 are one person under two spellings of a tax id.
    customers = spark.createDataFrame([(1, "11.111"), (2, "11111"), (3, None)], "id bigint, tax_id string")
    orders = spark.createDataFrame([(10, 1, decimal.Decimal("100.00")), (11, 2, decimal.Decimal("300.00")),
                                    (12, 3, decimal.Decimal("250.00"))],
                                   "id bigint, customer_id bigint, total decimal(14,2)")
    lines = spark.createDataFrame([(1, 5), (2, 6), (3, 5), (3, 6)], "customer_id bigint, category_id int")
    got = [tuple(r) for r in Q.elite_by_person(orders, lines, customers, min_categories=2, k=5).collect()]
    assert got == [(1, "id:3", 1, 250.0, 2), (2, "tax:11111", 2, 200.0, 2)]
