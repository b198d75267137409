"""Invariants that hold on any input, checked on the odd table set.

Tier counts add up to the customer count; lifetime value has one row per
customer; cross-sell owners are multi-product owners; results do not depend
on the session time zone or on how the input is partitioned; and the exact
half-up division agrees with Python's decimal arithmetic.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deposit_analytics.functions.money import divide_half_up, kobo_to_naira
from deposit_analytics.operators.plans import multi_product_owners
from deposit_analytics.plans.cross_sell import cross_sell_customers
from deposit_analytics.plans.dormancy import dormant_plans
from deposit_analytics.plans.frequency import frequency_segments
from deposit_analytics.plans.lifetime_value import customer_lifetime_value
from deposit_analytics.sources.tables import Tables, read_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return read_tables(spark, data_dir("odd"))


def test_tier_counts_sum_to_customers(odd):
    total = sum(r.customer_count for r in frequency_segments(odd.customers, odd.ledger).collect())
    assert total == odd.customers.count()


def test_lifetime_value_has_one_row_per_customer(odd):
    rows = customer_lifetime_value(odd.customers, odd.ledger).select("customer_id").collect()
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in odd.customers.select("id").collect())


def test_cross_sell_owners_are_multi_product_owners(odd):
    report = {r.owner_id for r in cross_sell_customers(odd.customers, odd.plans, odd.ledger)
              .collect()}
    owners = {r.owner_id for r in multi_product_owners(odd.plans, odd.ledger).collect()}
    assert report and report <= owners


def _snapshot(t: Tables):
    return (sorted(map(tuple, cross_sell_customers(t.customers, t.plans, t.ledger).collect())),
            [tuple(r) for r in frequency_segments(t.customers, t.ledger).collect()],
            [tuple(r) for r in dormant_plans(t.plans, t.ledger).collect()],
            [tuple(r) for r in customer_lifetime_value(t.customers, t.ledger).collect()])


def test_time_zone_and_partitioning_change_nothing(spark, odd):
    baseline = _snapshot(odd)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Lagos")
        shifted = _snapshot(odd)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        reshuffled = _snapshot(Tables(customers=odd.customers.repartition(3),
                                      plans=odd.plans.repartition(5, "owner_id"),
                                      ledger=odd.ledger.repartition(7, "created_on")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == baseline
    assert reshuffled == baseline


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**17), st.integers(1, 10**6)), min_size=1, max_size=8),
       st.integers(0, 6))
def test_divide_half_up_matches_python(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(
        divide_half_up(kobo_to_naira("n"), F.col("d"), scale)).collect()]
    quantum = Decimal(1).scaleb(-scale)
    with localcontext() as exact:
        exact.prec = 60
        want = [(Decimal(n).scaleb(-2) / Decimal(d)).quantize(quantum, rounding=ROUND_HALF_UP)
                for n, d in pairs]
    assert got == want
