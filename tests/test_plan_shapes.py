"""Physical plans stay on the JVM and never pair every row with every row.

For every batch report the formatted plan must have no Python evaluation,
no cartesian or nested-loop join and no multi-distinct ``Expand``, and
ledger scans must read only the columns the report uses.
"""

from __future__ import annotations

import pytest

from deposit_analytics import jobs
from tests.conftest import data_dir

REPORTS = [
    "cross_sell_customers", "frequency_segments", "dormant_plans", "customer_lifetime_value",
    "customer_scorecard", "cross_sell_targets", "dormant_value_at_risk", "monthly_inflow_totals",
    "plan_kind_inflow_summary", "first_deposit_lag", "top_depositors",
    "frequency_segments_by_cohort", "clv_by_frequency_tier", "plan_reactivations",
    "plan_deposit_totals", "dormancy_trend", "monthly_active_savers", "ledger_rejects",
    "plan_rejects", "repeated_deliveries", "late_arrivals", "ledger_quality_summary",
    "status_amount_conflicts", "shared_email_accounts", "owner_activity", "third_party_deposits",
    "customer_reactivations",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "Expand"]


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, capsys, name):
    plan = formatted_plan(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"
    for line in plan.splitlines():
        if line.startswith("ReadSchema:") and "transaction_reference" in line:
            pytest.fail(f"{name} reads unused ledger columns: {line}")


def test_inflow_filter_reaches_the_scan(spark, capsys):
    plan = formatted_plan(jobs.deposit_totals(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(confirmed_amount), GreaterThan(confirmed_amount,0)]" in plan


def test_choices_of_pieces_are_never_broadcast(spark, capsys):
    """An account has hundreds of them, which its table's size does not show."""
    plan = formatted_plan(jobs.customer_matches(spark, data_dir("sf0.001")), capsys)
    merged = [line for line in plan.splitlines() if line.startswith("Left keys [1]: [key#")]
    assert len(merged) == 3
    tree = plan.split("\n\n\n")[0]
    assert tree.count("SortMergeJoin Inner") >= 5  # three by choices, two for the scores
