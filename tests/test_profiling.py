import os
import random

import pytest

from quayside.operators.quantiles import exact_quantiles
from quayside.plans import profiling as P
from quayside.plans import profiling_sql as PS
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (P.orders_eda_summary_job, PS.EDA_SUMMARY_SQL),
    (P.orders_null_counts_job, PS.NULL_COUNTS_SQL),
    (P.profile_shape_job, PS.SHAPE_SQL),
    (P.profile_describe_job, PS.DESCRIBE_SQL),
    (P.profile_integrity_job, PS.INTEGRITY_SQL),
    (P.profile_amount_spread_job, PS.SPREAD_SQL),
    (P.head_preview_job, PS.HEAD_PREVIEW_SQL),
    (P.string_format_money_job, PS.MONEY_TEXT_SQL),
    (P.math_round_abs_job, PS.ROUND_ABS_SQL),
    (P.date_trunc_month_job, PS.TRUNC_MONTH_SQL),
    (P.date_iso_weekday_job, PS.ISO_WEEKDAY_SQL),
    (P.monthly_revenue_by_channel_job, PS.MONTHLY_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def _interp(sorted_vals, p):
    h = p * (len(sorted_vals) - 1)
    lo, hi = int(h // 1), -int(-h // 1)
    return sorted_vals[lo] + (h - lo) * (sorted_vals[hi] - sorted_vals[lo])


def test_exact_quantiles_brute_force(spark):
    rng = random.Random(3)
    # A hot value holding a third of the rows, a heavy tail and nulls.
    vals = [5.0] * 400 + [rng.choice([1.0, 2.0, 3.5, 10.0, 1e6]) for _ in range(300)] + \
           [rng.uniform(-50, 50) for _ in range(500)]
    rows = [(v,) for v in vals] + [(None,)] * 7
    df = spark.createDataFrame(rows, "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.q: r.value for r in exact_quantiles(df, "x", probs, buckets=8).collect()}
    s = sorted(vals)
    for p in probs:
        assert got[p] == pytest.approx(_interp(s, p))


def test_describe_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "total double")
    r = P.describe(df).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    empty = P.describe(df.where("total > 100")).collect()[0]
    assert empty["count"] == 0 and empty["q1"] is None and empty["mean"] is None


def test_approx_quantiles_rank_bound(spark, sf001):
    from pyspark.sql import functions as F
    orders = P.RetailTables(spark, sf001).orders
    totals = sorted(float(r.total) for r in orders.where(F.col("total").isNotNull()).select("total").collect())
    n = len(totals)
    import bisect
    import math
    for r in P.approx_order_total_quantiles_job(spark, sf001).collect():
        v = float(r.value)
        lo, hi = bisect.bisect_left(totals, v) + 1, bisect.bisect_right(totals, v)
        target = math.ceil(r.q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
