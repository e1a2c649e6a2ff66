import itertools
import math
import os

import pytest

from quayside.plans import recommend as R
from quayside.plans import recommend_sql as RS
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (R.distinct_interactions_job, RS.INTERACTIONS_SQL),
    (R.interaction_crosstab_job, RS.CROSSTAB_SQL),
    (R.item_cosine_similarity_job, RS.COSINE_SQL),
    (R.recommend_top_k_job, RS.RECOMMEND_TOP_K_SQL),
    (R.filter_excluded_names_job, RS.FILTER_EXCLUDED_SQL),
    (R.customer_recommendations_job, RS.CUSTOMER_RECOMMENDATIONS_SQL),
    (R.recommendation_backtest_job, RS.RECOMMENDATION_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder, places=9)


def _weights(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, product_name string, weight bigint")


def test_hand_computed_target(spark):
    w = _weights(spark, [(1, "A", 1), (2, "A", 1), (1, "B", 1), (2, "B", 1), (3, "B", 1), (3, "C", 1)])
    got = [(r.rank, r.product_name, r.similarity) for r in R.recommend(w, "A", 5).collect()]
    assert got == [(1, "B", round(2 / math.sqrt(6), 6)), (2, "C", 0.0)]
    w2 = _weights(spark, [(1, "A", 2), (2, "A", 1), (1, "B", 1), (2, "B", 1), (3, "B", 1), (3, "C", 1)])
    got2 = [(r.product_name, r.similarity) for r in R.recommend(w2, "A", 5).collect()]
    assert got2 == [("B", round(3 / math.sqrt(15), 6)), ("C", 0.0)]
    assert R.recommend(w, "missing", 5).count() == 0


def _brute(rows):
    vec = {}
    for c, n, w in rows:
        vec.setdefault(n, {})[c] = w
    out = {}
    for a, b in itertools.permutations(vec, 2):
        dot = sum(vec[a][c] * vec[b].get(c, 0) for c in vec[a])
        if dot > 0:
            na = sum(v * v for v in vec[a].values())
            nb = sum(v * v for v in vec[b].values())
            out[(a, b)] = dot / math.sqrt(na * nb)
    return out, sorted(vec)


def test_similarity_and_all_targets_brute_force(spark):
    import random
    rng = random.Random(11)
    names = [f"n{i:02d}" for i in range(14)] + ["Ã", "a "]
    rows = []
    # Customer 1 stands for a walk-in account that buys almost everything.
    for n in names[:-1]:
        rows.append((1, n, rng.randint(1, 3)))
    for c in range(2, 40):
        for n in rng.sample(names, rng.randint(1, 4)):
            rows.append((c, n, rng.randint(1, 2)))
    rows.append((99, "lonely", 1))
    w = _weights(spark, rows)
    expect, all_names = _brute(rows)
    got = {(r.item, r.other_item): r.similarity for r in R.item_similarity(w).collect()}
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
        assert got[(k[1], k[0])] == pytest.approx(got[k], rel=1e-12)
    allt = R.recommend_all(w, 5).collect()
    by_target = {}
    for r in allt:
        by_target.setdefault(r.target, []).append((r.rank, r.product_name, r.similarity))
    assert set(by_target) == set(all_names)
    for t in all_names:
        single = [(r.rank, r.product_name, r.similarity) for r in R.recommend(w, t, 5).collect()]
        assert sorted(by_target[t]) == single


def _baskets(seed):
    """Made-up purchases: weights per customer and name, one customer with nearly everything."""
    import random
    rng = random.Random(seed)
    names = [f"n{i:02d}" for i in range(20)] + ["Ã", "a ", "A "]
    rows = [(1, n, rng.randint(1, 3)) for n in names[:-2]]
    return rows + [(c, n, rng.randint(1, 2)) for c in range(2, 60) for n in rng.sample(names, rng.randint(1, 5))] + [(99, "lonely", 1)]


def _brute_lists(rows, k):
    similar, names = _brute(rows)
    baskets = {}
    for c, n, w in rows:
        baskets.setdefault(c, {})[n] = w
    lists = {}
    for c, own in baskets.items():
        scores = [(-round(sum(w * similar.get((n, b), 0) for b, w in own.items()), 6), n) for n in names if n not in own]
        lists[c] = [(n, -s) for s, n in sorted(scores) if s < 0][:k]
    return lists


@pytest.mark.parametrize("part_pairs", [4_000_000, 60])
def test_customer_lists_brute_force(spark, monkeypatch, part_pairs):
    from quayside.operators import basket_scores
    monkeypatch.setattr(basket_scores, "PART_PAIRS", part_pairs)
    rows = _baskets(3)
    got = {}
    for r in R.recommend_to_customers(_weights(spark, rows), 5).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r.rank, r.product_name, r.score))
    for c, expected in _brute_lists(rows, 5).items():
        assert [(rank, n) for rank, n, _ in got.get(c, [])] == [(i, n) for i, (n, _) in enumerate(expected, 1)], c
        assert [s for *_, s in got.get(c, [])] == pytest.approx([s for _, s in expected], abs=1.1e-6)
    some = R.recommend_to_customers(_weights(spark, rows), 5, spark.createDataFrame([(5,), (5,), (777,)], "customer_id bigint"))
    assert [(r.rank, r.product_name, r.score) for r in some.orderBy("rank").collect()] == got[5]
    assert R.recommend_to_customers(_weights(spark, [])).count() == 0


def test_backtest_uses_only_earlier_orders(spark):
    import datetime as dt
    schema = "customer_id bigint, product_id bigint, product_name string, placed_at timestamp_ntz"
    early, late, after = (dt.datetime(*day) for day in ((2025, 12, 31, 23, 59), (2026, 3, 31, 23, 59), (2026, 4, 1)))
    train = [(1, 1, "A", early), (1, 2, "B", early), (2, 1, "A", early), (3, 3, "C", early), (3, 3, "C", early), (4, 3, "C", early), (3, 2, "B", early)]
    test = [(2, 2, "B", late), (2, 2, "B", late), (2, 1, "A", late), (2, 9, "asdf", late), (9, 1, "A", late), (None, 1, "A", late), (4, 1, "A", after)]
    lines = spark.createDataFrame(train + test, schema)
    got = {r.method: tuple(r)[1:] for r in R.backtest(lines, k=1).collect()}
    # Customer 2 has A; B is the only similar name, and the first of the best-sellers (B and C have two customers).
    assert got == {"similar": (1, 1, 1, 1, 1.0, 1.0), "popular": (1, 1, 1, 1, 1.0, 1.0)}
    got = {r.method: tuple(r)[1:] for r in R.backtest(spark.createDataFrame(train, schema)).collect()}
    assert got == {"similar": (0, 0, 0, 0, None, None), "popular": (0, 0, 0, 0, None, None)}
