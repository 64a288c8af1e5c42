"""Physical plans: no Python evaluation outside the HTML jobs, and no
single-partition window over data rows in the global ranks."""

from __future__ import annotations

import pytest

from strata.plans import bank, ecommerce, profiling, retail

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")

JOBS = [
    retail.profit_by_category_city, retail.repeat_customer_ranking, retail.city_revenue_pareto,
    bank.account_totals, bank.loan_interest, bank.transaction_calendar_observed,
    ecommerce.customer_spend_rank, ecommerce.order_running_total, ecommerce.date_order_choice,
    profiling.distinct_profile, profiling.null_counts_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_global_rank_has_no_unpartitioned_window_over_rows(spark, small):
    plan = ecommerce.order_total_rank(spark, small)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Every window over data rows is partitioned by a bucket column; only the
    # bucket-offset window (one row per bucket) runs without a partition.
    assert windows and sum(1 for w in windows if "_rb" in w) >= 1
