"""Every report and stage that has a reference SQL statement must agree with it.

The SQL runs in DuckDB over the same Parquet files; rows are compared as
ordered lists for sorted reports and as multisets otherwise, with exact
decimals. Runs on the sf0.01 tables and on the deliberately odd table set
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from deposit_analytics import jobs
from deposit_analytics.operators import customers, ledger, plans, quality
from deposit_analytics.plans import activity, books, cross_sell, dormancy, frequency, goals
from deposit_analytics.plans import lifetime_value, matching, retention, rings, scorecard
from deposit_analytics.sources import tables
from tests.conftest import assert_same_rows, data_dir, run_sql

# (job, reference SQL, compare in order)
CASES = {
    "cross_sell_customers": (jobs.cross_sell_customers, cross_sell.CROSS_SELL_CUSTOMERS_SQL, True),
    "cross_sell_targets": (jobs.cross_sell_targets, cross_sell.CROSS_SELL_TARGETS_SQL, True),
    "frequency_segments": (jobs.frequency_segments, frequency.FREQUENCY_SEGMENTS_SQL, True),
    "frequency_segments_by_cohort": (jobs.frequency_segments_by_cohort,
                                     frequency.FREQUENCY_SEGMENTS_BY_COHORT_SQL, True),
    "dormant_plans": (jobs.dormant_plans, dormancy.DORMANT_PLANS_SQL, True),
    "dormant_value_at_risk": (jobs.dormant_value_at_risk, dormancy.DORMANT_VALUE_AT_RISK_SQL, False),
    "plan_reactivations": (jobs.plan_reactivations, dormancy.PLAN_REACTIVATIONS_SQL, False),
    "customer_reactivations": (jobs.customer_reactivations,
                               dormancy.CUSTOMER_REACTIVATIONS_SQL, False),
    "dormancy_trend": (jobs.dormancy_trend, dormancy.DORMANCY_TREND_SQL, True),
    "customer_lifetime_value": (jobs.customer_lifetime_value,
                                lifetime_value.CUSTOMER_LIFETIME_VALUE_SQL, True),
    "clv_by_frequency_tier": (jobs.clv_by_frequency_tier,
                              lifetime_value.CLV_BY_FREQUENCY_TIER_SQL, True),
    "customer_tenure": (jobs.customer_tenure, lifetime_value.CUSTOMER_TENURE_SQL, False),
    "customer_scorecard": (jobs.customer_scorecard, scorecard.CUSTOMER_SCORECARD_SQL, False),
    "monthly_inflow_totals": (jobs.monthly_inflow_totals, activity.MONTHLY_INFLOW_TOTALS_SQL, True),
    "monthly_active_savers": (jobs.monthly_active_savers, activity.MONTHLY_ACTIVE_SAVERS_SQL, True),
    "first_deposit_lag": (jobs.first_deposit_lag, activity.FIRST_DEPOSIT_LAG_SQL, False),
    "top_depositors": (jobs.top_depositors, activity.TOP_DEPOSITORS_SQL, True),
    "plan_kind_inflow_summary": (jobs.plan_kind_inflow_summary,
                                 activity.PLAN_KIND_INFLOW_SUMMARY_SQL, True),
    "plan_deposit_totals": (jobs.plan_deposit_totals, activity.PLAN_DEPOSIT_TOTALS_SQL, False),
    "inflows": (jobs.inflows, ledger.INFLOWS_SQL, False),
    "deposit_totals": (jobs.deposit_totals, ledger.DEPOSIT_TOTALS_SQL, False),
    "deposit_stats": (jobs.deposit_stats, ledger.DEPOSIT_STATS_SQL, False),
    "last_inflow": (jobs.last_inflow, ledger.LAST_INFLOW_SQL, False),
    "monthly_activity": (jobs.monthly_activity, ledger.MONTHLY_ACTIVITY_SQL, False),
    "active_month_rate": (jobs.active_month_rate, ledger.ACTIVE_MONTH_RATE_SQL, False),
    "funded_plans": (jobs.funded_plans, plans.FUNDED_PLANS_SQL, False),
    "funded_plan_counts": (jobs.funded_plan_counts, plans.FUNDED_PLAN_COUNTS_SQL, False),
    "multi_product_owners": (jobs.multi_product_owners, plans.MULTI_PRODUCT_OWNERS_SQL, False),
    "live_plans": (jobs.live_plans, plans.LIVE_PLANS_SQL, False),
    "plan_inactivity": (jobs.plan_inactivity, plans.PLAN_INACTIVITY_SQL, False),
    "frequency_tiers": (jobs.frequency_tiers, customers.FREQUENCY_TIERS_SQL, False),
    "owner_activity": (jobs.owner_activity, ledger.OWNER_ACTIVITY_SQL, False),
    "scan_customers": (jobs.scan_customers, tables.SCAN_CUSTOMERS_SQL, False),
    "scan_plans": (jobs.scan_plans, tables.SCAN_PLANS_SQL, False),
    "scan_ledger": (jobs.scan_ledger, tables.SCAN_LEDGER_SQL, False),
    "third_party_deposits": (jobs.third_party_deposits, activity.THIRD_PARTY_DEPOSITS_SQL, False),
    "ledger_rejects": (jobs.ledger_rejects, quality.LEDGER_REJECTS_SQL, False),
    "plan_rejects": (jobs.plan_rejects, quality.PLAN_REJECTS_SQL, False),
    "repeated_deliveries": (jobs.repeated_deliveries, quality.REPEATED_DELIVERIES_SQL, False),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL, False),
    "ledger_quality_summary": (jobs.ledger_quality_summary,
                               quality.LEDGER_QUALITY_SUMMARY_SQL, False),
    "status_amount_conflicts": (jobs.status_amount_conflicts,
                                quality.STATUS_AMOUNT_CONFLICTS_SQL, False),
    "shared_email_accounts": (jobs.shared_email_accounts,
                              quality.SHARED_EMAIL_ACCOUNTS_SQL, False),
    "plan_statements": (jobs.plan_statements, books.PLAN_STATEMENTS_SQL, False),
    "month_close": (jobs.month_close, books.MONTH_CLOSE_SQL, False),
    "cohort_retention": (jobs.cohort_retention, retention.COHORT_RETENTION_SQL, False),
    "missed_deposits": (jobs.missed_deposits, goals.MISSED_DEPOSITS_SQL, False),
    "goal_progress": (jobs.goal_progress, goals.GOAL_PROGRESS_SQL, False),
    "clv_backtest": (jobs.clv_backtest, lifetime_value.CLV_BACKTEST_SQL, True),
    "customer_matches": (jobs.customer_matches, matching.CUSTOMER_MATCHES_SQL, False),
    "circular_funding": (jobs.circular_funding, rings.CIRCULAR_FUNDING_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    folder = data_dir(scale)
    columns, rows = run_sql(folder, sql)
    assert_same_rows(job(spark, folder), rows, columns, ordered=ordered)
