"""Monthly books and savings goals: hand-worked rows, reruns and late records.

All ids and amounts are made up for the tests; amounts are in kobo.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from deposit_analytics.plans import books, goals, retention
from deposit_analytics.plans.lifetime_value import clv_backtest
from deposit_analytics.sources.publish import read_published
from deposit_analytics.sources.schemas import CUSTOMER_SCHEMA, LEDGER_SCHEMA, PLAN_SCHEMA
from tests.conftest import frame


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def payment(number: int, plan: int | None, amount: int | None, day: str | None,
            recorded: str | None = None, payer: int = 1) -> dict:
    return {"id": number, "plan_id": plan, "owner_id": payer, "confirmed_amount": amount,
            "transaction_date": day and at(day), "created_on": at(recorded or day)}


def found(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_statements_carry_totals_and_set_unknown_plans_aside(spark):
    plans = frame(spark, PLAN_SCHEMA, [{"id": 1, "owner_id": 7}, {"id": 2}])
    twice = payment(3, 1, -700, "2024-03-09")
    ledger = frame(spark, LEDGER_SCHEMA, [
        payment(1, 1, 500, "2024-01-31 23:59:59"), payment(2, 1, None, "2024-01-02"), twice, twice,
        payment(4, 1, 300, None, "2024-03-01"), payment(5, 9, 10, "2024-01-01"),
        payment(6, None, 20, "2024-01-01"), payment(6, None, 20, "2024-01-01")])
    root = tempfile.mkdtemp(prefix="deposit-analytics-test-")
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    want = [(1, january, 7, 2, Decimal("0.00"), Decimal("5.00"), Decimal("0.00"), Decimal("5.00")),
            (1, march, 7, 2, Decimal("5.00"), Decimal("3.00"), Decimal("7.00"), Decimal("1.00"))]
    for _ in range(2):  # a rerun publishes the same again
        assert found(books.plan_statements(plans, ledger, root)) == want
    aside = read_published(spark, f"{root}/{books.UNKNOWN_PLANS}")
    assert aside.columns == ledger.columns
    assert sorted(row.id for row in aside.collect()) == [5, 6]


def test_totals_of_one_plan_are_summed_where_its_rows_are(spark):
    """A plan with most of the ledger reaches the running total as one row per month."""
    plans = frame(spark, PLAN_SCHEMA, [{"id": 1}])
    ledger = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "1L AS plan_id", "1L AS owner_id", "100L AS confirmed_amount", "100L AS amount",
        "timestamp_ntz'2024-01-01' + make_interval(0, int(id % 12)) AS transaction_date",
        "'success' AS transaction_status", "'' AS transaction_reference", "'' AS gateway",
        "'' AS description", "timestamp_ntz'2024-12-31' AS created_on")
    rows = found(books.monthly_statements(plans, ledger))
    assert len(rows) == 12 and rows[-1][-1] == Decimal("20000.00")
    plan = books.monthly_statements(plans, ledger)._jdf.queryExecution().sparkPlan().toString()
    window = plan.index("Window")
    assert plan.index("HashAggregate") > window and plan.count("partial_sum") >= 1


def test_closed_months_stay_as_they_were_published(spark):
    root = tempfile.mkdtemp(prefix="deposit-analytics-test-")
    first = [payment(1, 1, 100, "2024-01-05"), payment(2, 1, 200, "2024-02-05"),
             payment(3, 1, 50, "2024-01-20", "2024-02-02")]
    ledger = frame(spark, LEDGER_SCHEMA, first)
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    closed = [(january, january, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"))]
    assert found(books.month_close(ledger, root, through="2024-01-31")) == closed
    closed += [(february, january, 1, Decimal("0.50"), Decimal("0.00"), Decimal("1.50")),
               (february, february, 1, Decimal("2.00"), Decimal("0.00"), Decimal("2.00"))]
    assert found(books.month_close(ledger, root)) == closed
    # A January record that was missing so far waits for the next close.
    late = first + [payment(4, 1, -30, "2024-01-07")]
    assert found(books.month_close(frame(spark, LEDGER_SCHEMA, late), root)) == closed
    more = frame(spark, LEDGER_SCHEMA, late + [payment(5, 1, 7, "2024-03-01")])
    closed += [(march, january, 1, Decimal("0.00"), Decimal("0.30"), Decimal("1.20")),
               (march, march, 1, Decimal("0.07"), Decimal("0.00"), Decimal("0.07"))]
    for _ in range(2):
        assert found(books.month_close(more, root)) == closed


def test_a_close_that_stopped_before_it_was_logged_is_repeated(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="deposit-analytics-test-")
    ledger = frame(spark, LEDGER_SCHEMA, [payment(1, 1, 100, "2024-01-05")])
    monkeypatch.setattr(books, "_CLOSED", "missing/\0")
    with pytest.raises(Exception):
        books.month_close(ledger, root)
    monkeypatch.undo()
    try:
        left_behind = spark.read.parquet(f"{root}/{books._CLOSES}").count()
    except AnalysisException:
        left_behind = 0
    rows = found(books.month_close(ledger, root))
    assert [row[2] for row in rows] == [1], left_behind


def test_deposits_due_met_and_missed(spark):
    live = {"is_regular_savings": 1, "is_archived": 0, "is_deleted": 0, "owner_id": 5}
    plans = frame(spark, PLAN_SCHEMA, [
        live | {"id": 1, "frequency": " Weekly ", "created_on": at("2024-01-03 12:00:00")},
        live | {"id": 2, "frequency": "MONTHLY", "created_on": at("2023-10-31")},
        live | {"id": 3, "frequency": "daily", "created_on": at("2024-01-29")},
        live | {"id": 4, "frequency": "daily", "created_on": at("2024-01-30")},
        live | {"id": 5, "frequency": "manual", "created_on": at("2023-01-01")},
        live | {"id": 6, "frequency": "monthly"},
        live | {"id": 7, "frequency": "monthly", "is_archived": 1, "created_on": at("2023-01-01")}])
    ledger = frame(spark, LEDGER_SCHEMA, [
        payment(1, 1, 10, "2024-01-05"),      # the week of creation is not due
        payment(2, 1, 10, "2024-01-08"), payment(3, 1, 10, "2024-01-14 23:00:00"),
        payment(4, 1, 10, "2024-01-30"),      # this week has not ended
        payment(5, 2, -10, "2024-01-10"),     # a reversal meets nothing
        payment(6, 2, 10, "2023-11-30")])
    # 2024-01-31 is a Wednesday. Due weeks start on 8, 15 and 22 January.
    assert found(goals.missed_deposits(plans, ledger, as_of="2024-01-31")) == [
        (1, 5, "weekly", 3, 1, 2), (2, 5, "monthly", 2, 1, 1), (3, 5, "daily", 1, 0, 1)]


def test_a_target_once_reached_keeps_its_day(spark):
    plans = frame(spark, PLAN_SCHEMA, [{"id": 1, "amount": 1000}, {"id": 2, "amount": 1000},
                                       {"id": 3, "amount": 0}, {"id": 4, "amount": 5}])
    ledger = frame(spark, LEDGER_SCHEMA, [
        payment(1, 1, 1500, "2024-01-01 08:00:00"), payment(2, 1, -600, "2024-01-01 09:00:00"),
        payment(3, 1, 100, None, "2024-01-04"), payment(4, 1, -900, "2024-01-06"),
        payment(5, 2, 999, "2024-01-01")])
    assert found(goals.goal_progress(plans, ledger)) == [
        (1, None, Decimal("10.00"), Decimal("1.00"), dt.date(2024, 1, 4)),
        (2, None, Decimal("10.00"), Decimal("9.99"), None),
        (4, None, Decimal("0.05"), Decimal("0.00"), None)]


def test_silent_months_of_a_cohort_have_rows(spark):
    customers = frame(spark, CUSTOMER_SCHEMA, [
        {"id": 1, "date_joined": at("2024-01-31 22:00:00")}, {"id": 2, "date_joined": at("2024-01-01")},
        {"id": 3, "date_joined": at("2024-04-02")}, {"id": 4}])
    ledger = frame(spark, LEDGER_SCHEMA, [
        payment(1, 1, 5, "2024-01-31"), payment(2, 1, 5, "2024-03-01"), payment(3, 1, 5, "2024-03-02"),
        payment(4, 1, 5, "2023-12-31", payer=2), payment(5, 1, 5, "2024-01-31", payer=4)])
    january = dt.date(2024, 1, 1)
    half, none = Decimal("0.500000"), Decimal("0.000000")
    assert found(retention.cohort_retention(customers, ledger, as_of="2024-04-30")) == [
        (january, 0, 2, 1, half), (january, 1, 2, 0, none), (january, 2, 2, 1, half)]


def test_value_bands_with_ties_and_few_customers(spark):
    joined = at("2023-07-01")
    customers = frame(spark, CUSTOMER_SCHEMA, [{"id": i, "date_joined": joined} for i in range(1, 5)]
                      + [{"id": 9, "date_joined": at("2024-07-01")}, {"id": 10}])
    ledger = frame(spark, LEDGER_SCHEMA, [
        payment(1, 1, 1_000_000, "2024-01-01", payer=1), payment(2, 1, 1_000_000, "2024-01-01", payer=2),
        payment(3, 1, 2_000_000, "2024-06-30", payer=3),
        payment(4, 1, 500_000, "2024-07-01", payer=4),         # the year after: 5.00
        payment(5, 1, 1_000_000, "2025-06-30 23:59:59", payer=3),
        payment(6, 1, 9_000_000, "2025-07-01", payer=3)])
    # Tenure is 12 months, so a value is 0.1 % of what was paid in.
    rows = [tuple(row) for row in clv_backtest(customers, ledger).collect()]
    assert rows == [(0, 1, Decimal("0.00"), Decimal("5.00"), Decimal("5.00")),
                    (4, 1, Decimal("20.00"), Decimal("10.00"), Decimal("10.00")),
                    (7, 1, Decimal("10.00"), Decimal("0.00"), Decimal("10.00")),
                    (10, 1, Decimal("10.00"), Decimal("0.00"), Decimal("10.00"))]
