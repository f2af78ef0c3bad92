"""Plan shape: no Python in the main jobs, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from martspark import jobs

MAIN_JOBS = [
    "fct_orders", "bi_orders", "bi_reviews_by_state", "kpi_revenue_ticket", "core_test_suite",
    "profile_raw_layer", "reconcile_layers", "seller_scorecard", "category_revenue",
    "seller_customer_distance", "stg_geolocation", "delivery_satisfaction_entry",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.delivery_satisfaction_entry(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_approved_at" not in plan and "review_comment_message" not in plan
