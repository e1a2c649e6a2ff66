"""Plan-shape checks: the physical plans must stay distributed.

No Cartesian products or nested-loop joins, no row-at-a-time Python UDFs.
A single-partition exchange under a keyless aggregate only merges one
partial row per task; any other single-partition exchange (under a window or
a sort) is allowed only where the rows reaching it are bounded by a
parameter or the catalog (top-k rankings, seven weekdays, the product name
index, bucket totals of the quantile selection).
"""

import contextlib
import io
import os

import pytest

from quayside.plans import calendar, forecast, orders, profiling, quality, recommend, segmentation
from tests.conftest import data_root

JOBS = {
    "elite_top_category": segmentation.elite_top_category_job,
    "elite_category_ranking": segmentation.elite_category_ranking_job,
    "join_customer_metrics": segmentation.join_customer_metrics_job,
    "weekday_true_average": calendar.weekday_true_average_job,
    "weekday_average_by_location": calendar.weekday_average_by_location_job,
    "agg_daily_zero_fill": calendar.agg_daily_zero_fill_job,
    "forecast_backtest": forecast.forecast_backtest_job,
    "forecast_next_month": forecast.forecast_next_month_job,
    "item_cosine_similarity": recommend.item_cosine_similarity_job,
    "recommend_top_k": recommend.recommend_top_k_job,
    "recommend_all_targets": recommend.recommend_all_targets_job,
    "profile_describe": profiling.profile_describe_job,
    "orders_null_counts": profiling.orders_null_counts_job,
    "order_snapshot_upsert": orders.order_snapshot_upsert_job,
    "approx_distinct_buyers_per_category": orders.approx_distinct_buyers_per_category_job,
    "customer_duplicate_tax_ids": quality.customer_duplicate_tax_ids_job,
}

#: Reports allowed a single-partition exchange, with the bounded input it serves.
SINGLE_PARTITION_OK = {
    "elite_top_category",        # top-k cohort ranking (k rows)
    "elite_category_ranking",    # cohort ranking and category shares (catalog)
    "weekday_true_average",      # seven weekday rows
    "item_cosine_similarity",    # product-name index (catalog)
    "recommend_top_k",           # ranking of the k best
    "recommend_all_targets",     # product-name index (catalog)
    "profile_describe",          # quantile bucket totals (64 rows)
}


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _gathering_exchanges(plan: str) -> list[str]:
    """Parents of single-partition exchanges that are not keyless aggregates."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        indent = len(line) - len(line.lstrip(" :+-"))
        parent = next((p for p in reversed(lines[:i]) if len(p) - len(p.lstrip(" :+-")) < indent), "")
        op = parent.lstrip(" :+-")
        if not any(op.startswith(f"{agg}(keys=[]") for agg in ("HashAggregate", "ObjectHashAggregate",
                                                               "SortAggregate")):
            found.append(op.split("(")[0].split(" [")[0])
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_distributed(spark, name):
    df = JOBS[name](spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in SINGLE_PARTITION_OK:
        assert _gathering_exchanges(_plan(df, "simple")) == [], name


def test_scans_are_pruned(spark):
    plan = _plan(segmentation.elite_top_category_job(spark, os.path.join(data_root(), "sf0.01")))
    assert "ReadSchema: struct<id:bigint,name:string>" not in plan
    assert "ReadSchema: struct<id:bigint,category_id:int>" in plan
    assert "description" not in plan


def test_gathering_check_catches_unpartitioned_window(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _gathering_exchanges(_plan(df, "simple")) == ["Sort"]
    ok = spark.range(100).agg(F.sum("id"))
    assert _gathering_exchanges(_plan(ok, "simple")) == []
