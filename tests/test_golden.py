"""Hand-worked cases for the four headline reports and the tenure rule.

The tables are tiny and built here (all names and amounts are made up for
the test); each row exercises one rule: both kind flags on one plan, money
following the payer, zero and negative amounts, NULL names, flags and dates,
an inflow after the report date, exact anniversaries and month ends.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import completed_months
from deposit_analytics.plans.cross_sell import cross_sell_customers
from deposit_analytics.plans.dormancy import dormant_plans
from deposit_analytics.plans.frequency import frequency_segments
from deposit_analytics.plans.lifetime_value import customer_lifetime_value
from deposit_analytics.sources.schemas import CUSTOMER_SCHEMA, LEDGER_SCHEMA, PLAN_SCHEMA

AS_OF = dt.date(2024, 3, 1)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


CUSTOMERS = [  # id, first, last, joined
    (1, "Ada", "Obi", "2023-03-01"),
    (2, "Bo", None, "2023-01-31 10:00:00"),
    (3, "Cy", "Eze", "2024-02-01 10:00:00"),
    (4, "Di", "Ali", "2022-03-15"),
    (5, "Eli", "Uche", "2024-04-20"),
    (6, "Fe", "Ojo", "2023-11-01"),
    (7, "Gil", "Ade", None),
]

PLANS = [  # id, owner, savings, fund, archived, deleted, created
    (10, 1, 1, 0, 0, 0, "2023-03-01"),
    (11, 1, 0, 1, 0, 0, "2023-03-01"),
    (12, 1, 0, 0, 0, 0, "2023-03-01"),
    (20, 2, 1, 1, 0, 0, "2023-02-01"),
    (30, 3, 1, 0, 0, 0, "2024-02-01"),
    (31, 3, 0, 1, 0, 0, "2024-02-01"),
    (40, 4, 0, 1, 0, 0, "2022-03-15"),
    (41, 4, 1, 0, None, 0, "2022-03-15"),
    (42, 4, 1, 0, 0, 1, "2022-03-15"),
    (50, 5, 1, 1, 0, 0, "2023-11-01"),
    (60, 6, 1, 0, 1, 0, "2023-11-01"),
    (61, 6, 0, 1, 0, 1, "2023-11-01"),
    (70, 7, 1, None, 0, 0, "2022-01-01"),
]

LEDGER = [  # id, plan, payer, amount (kobo), date
    (1, 10, 1, 100000, "2023-03-01 09:00:00"),
    (2, 10, 1, 50000, "2023-03-02 23:59:59"),
    (3, 11, 1, 250000, "2023-03-01 23:59:59"),
    (4, 11, 1, 0, "2024-02-20"),
    (5, 12, 1, 12345, "2023-03-20"),
    (6, 20, 2, 1300000, "2023-02-10"),
    (7, 20, 2, None, "2024-02-10"),
    *[(i, 30, 3, 1000, "2024-02-10") for i in range(8, 17)],
    (17, 31, 3, -500, "2024-02-11"),
    (18, 60, 6, 500, "2023-11-05"),
    (19, 61, 6, 500, "2023-11-06"),
    (20, 50, 6, 500, "2023-11-07"),
    (21, 70, 7, 900, "2024-06-01"),
    (22, 70, 7, 900, None),
    (23, 99, 9, 700, "2024-01-01"),
    (6, 20, 2, 1300000, "2023-02-10"),  # a repeated delivery of id 6
]


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(
        [(i, None, f, last, None, ts(j), 1, None) for i, f, last, j in CUSTOMERS],
        CUSTOMER_SCHEMA)
    plans = spark.createDataFrame(
        [(i, o, None, None, 1, s, fund, a, d, None, None, ts(c))
         for i, o, s, fund, a, d, c in PLANS], PLAN_SCHEMA)
    ledger = spark.createDataFrame(
        [(i, p, o, amt, amt, ts(when), "success", None, None, None, ts("2024-01-01"))
         for i, p, o, amt, when in LEDGER], LEDGER_SCHEMA)
    return customers, plans, ledger


def test_cross_sell(tables):
    customers, plans, ledger = tables
    rows = [tuple(r) for r in cross_sell_customers(customers, plans, ledger).collect()]
    assert rows == [
        (2, None, 1, 1, Decimal("13000.00")),
        (1, "Ada Obi", 1, 1, Decimal("4123.45")),
        (6, "Fe Ojo", 1, 1, Decimal("15.00")),
    ]


def test_frequency(tables):
    customers, _, ledger = tables
    rows = [tuple(r) for r in frequency_segments(customers, ledger).collect()]
    assert rows == [
        ("High Frequency", 1, Decimal("10.0")),
        ("Medium Frequency", 1, Decimal("3.0")),
        ("Low Frequency", 5, Decimal("0.9")),
    ]


def test_dormancy(tables):
    _, plans, ledger = tables
    rows = [tuple(r) for r in dormant_plans(plans, ledger, AS_OF).collect()]
    assert rows == [
        (40, 4, "Investment", None, 717),
        (20, 2, "Savings", dt.date(2023, 2, 10), 385),
        (11, 1, "Investment", dt.date(2023, 3, 1), 366),
    ]


def test_dormancy_threshold_only_removes_rows(tables):
    _, plans, ledger = tables
    loose = {r.plan_id for r in dormant_plans(plans, ledger, AS_OF, idle_days=300).collect()}
    strict = {r.plan_id for r in dormant_plans(plans, ledger, AS_OF, idle_days=380).collect()}
    assert strict <= loose and strict == {40, 20}


def test_lifetime_value(tables):
    customers, _, ledger = tables
    rows = [tuple(r) for r in customer_lifetime_value(customers, ledger, AS_OF).collect()]
    assert rows == [
        (2, None, 13, 1, Decimal("12.00")),
        (1, "Ada Obi", 12, 4, Decimal("4.12")),
        (6, "Fe Ojo", 4, 3, Decimal("0.05")),
        (3, "Cy Eze", 0, 9, Decimal("0.00")),
        (4, "Di Ali", 23, 0, Decimal("0.00")),
        (5, "Eli Uche", -1, 0, Decimal("0.00")),
        (7, "Gil Ade", None, 2, Decimal("0.00")),
    ]


@pytest.mark.parametrize("joined, as_of, expected", [
    ("2001-01-31 00:00:00", "2001-02-28", 0),
    ("2001-01-15 10:00:00", "2001-02-15", 0),
    ("2001-01-31 10:00:00", "2001-03-01", 1),
    ("2001-01-31 00:00:00", "2001-02-01", 0),
    ("2001-03-20 00:00:00", "2001-03-01", 0),
    ("2001-04-20 00:00:00", "2001-03-01", -1),
    ("2000-02-29 00:00:00", "2001-02-28", 11),
    ("2000-03-01 00:00:00", "2001-03-01", 12),
])
def test_tenure_boundaries(spark, joined, as_of, expected):
    df = spark.createDataFrame([(ts(joined),)], "j timestamp_ntz")
    got = df.select(completed_months(F.col("j"), as_of).alias("m")).first()["m"]
    assert got == expected


def test_lifetime_value_margin_scales(tables):
    customers, _, ledger = tables
    base = {r.customer_id: r.estimated_clv
            for r in customer_lifetime_value(customers, ledger, AS_OF).collect()}
    doubled = {r.customer_id: r.estimated_clv
               for r in customer_lifetime_value(customers, ledger, AS_OF, margin_bp=20).collect()}
    assert doubled[2] == Decimal("24.00") and base[2] == Decimal("12.00")
    assert doubled[1] == Decimal("8.25")  # 0.024 * 4123.45 / 12 = 8.2469
