"""Small hand-computed cases for ties, gaps and empty inputs."""

import datetime as dt
import decimal

from quayside.plans import calendar as C
from quayside.plans import segmentation as S

ORDER_SCHEMA = ("id bigint, channel string, customer_id bigint, location_id bigint, total decimal(14,2), "
                "placed_at timestamp_ntz")
LINE_SCHEMA = "line_id bigint, order_id bigint, customer_id bigint, category_id int, quantity int"


def _d(x):
    return decimal.Decimal(str(x))


def test_elite_tie_goes_to_lower_id(spark):
    ts = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([
        (10, "pos", 1, 1, _d(100), ts), (11, "pos", 1, 1, _d(300), ts),
        (20, "pos", 2, 1, _d(200), ts), (30, "pos", 3, 1, _d(900), ts)], ORDER_SCHEMA)
    lines = spark.createDataFrame([
        (1, 10, 1, 5, 1), (2, 10, 1, 5, 1), (3, 10, 1, 6, 1), (4, 11, 1, 6, 1),
        (5, 20, 2, 5, 1), (6, 20, 2, 7, 1), (7, 30, 3, 5, 9)], LINE_SCHEMA)
    metrics = S.customer_metrics(orders, lines)
    top = S.elite_customers(metrics, min_categories=2, k=1).collect()
    assert [(r.rank, r.customer_id, r.avg_ticket, r.categories) for r in top] == [(1, 1, 200.0, 2)]
    assert S.elite_customers(metrics, min_categories=2, k=5).count() == 2


def test_weekday_calendar_counts_empty_days(spark):
    orders = spark.createDataFrame([
        (1, "pos", 1, 1, _d(100), dt.datetime(2024, 1, 1, 10)),
        (2, "pos", 1, 1, _d(50), dt.datetime(2024, 1, 15, 23, 59)),
        (3, "online", 1, None, _d(999), dt.datetime(2024, 1, 8)),
        (4, "online", 1, None, _d(999), dt.datetime(2024, 1, 20)),
        (5, "POS", 1, 1, _d(999), dt.datetime(2024, 1, 9)),
        (6, None, 1, 1, _d(999), dt.datetime(2024, 1, 10))], ORDER_SCHEMA)
    got = {r.weekday_name: (r.days, float(r.revenue), float(r.avg_daily_revenue), r.rank_worst)
           for r in C.weekday_true_average(orders).collect()}
    assert sum(v[0] for v in got.values()) == 15
    assert got["Segunda-feira"] == (3, 150.0, 50.0, 7)
    others = [v for k, v in got.items() if k != "Segunda-feira"]
    assert all(v[0] == 2 and v[2] == 0.0 for v in others)
    assert sorted(v[3] for v in others) == [1, 2, 3, 4, 5, 6]
    assert got["Terça-feira"][3] == 1
    daily = C.daily_revenue(orders).collect()
    assert len(daily) == 15 and sum(float(r.revenue) for r in daily) == 150.0
    cal = C.calendar_orders(orders).collect()
    assert len(cal) == 2 + 13 and sum(1 for r in cal if r.order_id is None) == 13


def test_no_channel_orders_gives_no_rows(spark):
    orders = spark.createDataFrame([(1, "online", 1, 1, _d(5), dt.datetime(2024, 1, 1))], ORDER_SCHEMA)
    assert C.weekday_true_average(orders).count() == 0
    assert C.daily_revenue(orders).count() == 0
    assert C.calendar_orders(orders).count() == 0
    bounds = C.date_bounds(C.channel_orders(orders)).collect()
    assert [(r.first_day, r.last_day) for r in bounds] == [(None, None)]
    assert C.weekday_average_by_location(orders).count() == 0
