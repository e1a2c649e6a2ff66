import pytest

from quayside.plans import calendar as C
from quayside.plans import calendar_sql as CS
from quayside.plans import segmentation as S
from quayside.plans import segmentation_sql as SS
from tests.oracle import assert_same

CASES = [
    (S.elite_top_category_job, SS.ELITE_TOP_CATEGORY_SQL),
    (S.elite_top_customers_job, SS.ELITE_TOP_CUSTOMERS_SQL),
    (S.elite_category_ranking_job, SS.ELITE_CATEGORY_RANKING_SQL),
    (S.elite_cohort_trend_job, SS.ELITE_COHORT_TREND_SQL),
    (S.join_cohort_lines_job, SS.COHORT_LINES_SQL),
    (S.join_customer_metrics_job, SS.CUSTOMER_METRICS_SQL),
    (S.filter_min_diversity_job, SS.MIN_DIVERSITY_SQL),
    (S.project_average_ticket_job, SS.AVERAGE_TICKET_SQL),
    (S.agg_revenue_frequency_job, SS.REVENUE_FREQUENCY_SQL),
    (S.agg_category_diversity_job, SS.CATEGORY_DIVERSITY_SQL),
    (S.agg_category_units_job, SS.CATEGORY_UNITS_SQL),
    (S.join_sales_lines_job, SS.SALES_LINES_SQL),
    (C.agg_date_bounds_job, CS.DATE_BOUNDS_SQL),
    (C.date_spine_job, CS.DATE_SPINE_SQL),
    (C.agg_daily_zero_fill_job, CS.DAILY_ZERO_FILL_SQL),
    (C.join_calendar_left_job, CS.CALENDAR_LEFT_JOIN_SQL),
    (C.weekday_true_average_job, CS.WEEKDAY_TRUE_AVERAGE_SQL),
    (C.weekday_naive_vs_true_job, CS.WEEKDAY_NAIVE_VS_TRUE_SQL),
    (C.weekday_average_by_location_job, CS.WEEKDAY_BY_LOCATION_SQL),
    (C.filter_channel_orders_job, CS.CHANNEL_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, job, sql, scale):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)
