"""Jobs clean the raw rows once and go on with what they stored of them."""

from __future__ import annotations

import pytest

from starmart.operators import insights, quality
from starmart.plans import analytics, inputs


@pytest.mark.parametrize("job", [analytics.cohort_retention, analytics.customer_rfm])
def test_the_result_does_not_read_the_raw_rows_again(spark, sf001, job):
    assert not [f for f in job(spark, sf001).inputFiles() if "sales_raw" in f]


def test_cleaning_shuffles_only_the_columns_asked_for(spark, sf001):
    valid = quality.valid_rows(inputs.checked(spark, sf001)).select("customer_id")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    joined = plan.split("Join Inner")[1].splitlines()[1]
    assert "customer_id" in joined and "product_name" not in joined


def test_the_cube_is_the_same_in_any_number_of_tasks(spark, sf001, monkeypatch):
    orders = inputs.orders(spark, sf001)
    one = {tuple(r) for r in insights.dashboard_cube(orders).collect()}
    monkeypatch.setattr(insights, "CUBE_ROWS_PER_TASK", 50)
    assert {tuple(r) for r in insights.dashboard_cube(orders).collect()} == one
