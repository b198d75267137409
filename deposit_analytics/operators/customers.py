"""Customer-level stages: tenure, frequency tiers and inflow statistics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import completed_months
from deposit_analytics.functions.money import divide_half_up, kobo_to_naira
from deposit_analytics.functions.text import display_name
from deposit_analytics.operators.ledger import active_month_rate, owner_inflow_sums

HIGH = "High Frequency"
MEDIUM = "Medium Frequency"
LOW = "Low Frequency"

# Tier labels in report order.
TIER_ORDER = [HIGH, MEDIUM, LOW]


def tier_of(rate: Column, high: int = 10, medium: int = 3) -> Column:
    """Frequency tier label of a monthly rate."""
    return (F.when(rate >= high, HIGH).when(rate >= medium, MEDIUM).otherwise(LOW))


def clv_from(inflow_kobo: Column, inflow_count: Column, tenure_months: Column,
             margin_bp: int = 10) -> Column:
    """Estimated lifetime value in naira, ``decimal(20,2)``.

    ``12 * margin * S / tenure_months`` with ``S`` the inflow total in naira
    and ``margin`` = ``margin_bp`` basis points; 0.00 when the tenure is NULL
    or not positive, or there is no inflow.
    """
    margin = F.lit(Decimal(12 * margin_bp) / Decimal(10_000))
    valued = (tenure_months > 0) & (inflow_count > 0)
    value = divide_half_up(kobo_to_naira(inflow_kobo) * margin, tenure_months, 2)
    return F.coalesce(F.when(valued, value), F.lit(0)).cast("decimal(20,2)")


def tier_rank(category: Column) -> Column:
    """Sort key putting High before Medium before Low."""
    return (F.when(category == HIGH, 1).when(category == MEDIUM, 2)
            .when(category == LOW, 3).otherwise(4))


def customer_tenure(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``customer_id, name, tenure_months`` for every customer as of a date."""
    return customers.select(
        F.col("id").alias("customer_id"),
        display_name().alias("name"),
        completed_months(F.col("date_joined"), as_of).alias("tenure_months"),
    )


def frequency_tiers(customers: DataFrame, ledger: DataFrame,
                    high: int = 10, medium: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """``owner_id, monthly_rate, frequency_category`` for every customer.

    The rate is the payer's mean transactions per active month (0 without
    any ledger rows). Tiers are ``[high, inf)``, ``[medium, high)`` and the
    rest, tested on the six-decimal rate. Ledger owners that are not
    customers are dropped by the left join from the customer side. ``keep``
    names customer columns to carry along, avoiding a second customer scan.
    """
    rates = active_month_rate(ledger).select(F.col("owner_id").alias("id"), "monthly_rate")
    rate = F.coalesce(F.col("monthly_rate"), F.lit(0).cast("decimal(14,6)")).cast("decimal(14,6)")
    tiered = customers.select("id", *keep).join(rates, "id", "left").select(
        F.col("id").alias("owner_id"), rate.alias("monthly_rate"), *keep)
    return tiered.withColumn("frequency_category", tier_of(F.col("monthly_rate"), high, medium))


def customer_value(customers: DataFrame, ledger: DataFrame,
                   as_of: dt.date | str | None = None, margin_bp: int = 10) -> DataFrame:
    """Every customer with tenure, inflow count and estimated lifetime value.

    ``estimated_clv = 12 * margin * S / tenure_months`` with ``S`` the
    customer's inflow total in naira and ``margin`` = ``margin_bp`` basis
    points (10 bp = 0.1%, giving ``0.012 * S / tenure_months``): inflows per
    month of tenure, annualised, times the margin on the mean inflow (the
    count cancels). It is 0.00 when the tenure is NULL or not positive, or
    there is no inflow. Also returns the raw ``inflow_kobo`` so callers can
    reuse the aggregate.
    """
    sums = owner_inflow_sums(ledger).withColumnRenamed("owner_id", "customer_id")
    base = customer_tenure(customers, as_of).join(sums, "customer_id", "left")
    clv = clv_from(F.col("inflow_kobo"), F.col("inflow_count"), F.col("tenure_months"),
                   margin_bp)
    return base.select(
        "customer_id", "name", "tenure_months",
        F.coalesce(F.col("inflow_count"), F.lit(0)).cast("bigint").alias("total_transactions"),
        clv.alias("estimated_clv"),
        "inflow_kobo",
    )


# Reference SQL (DuckDB) for the frequency tiers, over the raw export views.

FREQUENCY_TIERS_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
monthly AS (SELECT owner_id, year(transaction_date) AS y, month(transaction_date) AS m,
                   count(*) AS n FROM txn GROUP BY ALL),
per_owner AS (SELECT owner_id, count(*) AS months, sum(n)::HUGEINT AS txns
              FROM monthly GROUP BY owner_id),
rated AS (SELECT u.id AS owner_id,
                 coalesce((2 * p.txns * 1000000 + p.months) // (2 * p.months), 0) AS rate_u
          FROM users_customuser u LEFT JOIN per_owner p ON p.owner_id = u.id)
SELECT owner_id,
       CAST(CAST(rate_u AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS monthly_rate,
       CASE WHEN rate_u >= 10000000 THEN 'High Frequency'
            WHEN rate_u >= 3000000 THEN 'Medium Frequency'
            ELSE 'Low Frequency' END AS frequency_category
FROM rated
"""
